"""Generate a small, fully synthetic network dataset for testing edge cases.

The data includes overlapping and duplicate names, timestamps on and near every boundary, clock
skew, duplicate rows, dangling foreign keys, and a hot device with a third of the rows. Only the
source system guarantees hold: keys are non-null and unique, and rows with the same event or
update ID are exact duplicates.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from netweft.sources.schemas import INCIDENT, POLL

START = datetime(2024, 3, 30, 20)
HOURS = 44
LONG_NAME = "edge-" + "abcdefghij" * 6
HOSTNAMES = [
    *(
        "sw-1",
        "sw-10",
        " SW-100 ",
        "sw-1",
        "a_b",
        "50%",
        "Zürn-fw",
        "q",
        "",
        "  ",
        None,
    ),
    *("core.net.example", "\tlb-2", LONG_NAME, "rt-7", "rt-8", "日本-sw"),
]
DEVICE_IDS = [f"DEV-{index}" for index in range(1, len(HOSTNAMES) + 1)]


class EdgeCaseNetwork:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        return {
            "sites": [self.site(code) for code in "ABC"],
            "devices": [self.device(*pair) for pair in zip(DEVICE_IDS, HOSTNAMES)],
            "device_exports": self.with_copies(self.exports()),
            "interfaces": [self.interface(index) for index in range(30)],
            "interface_polls": self.with_copies([self.poll() for _ in range(5000)]),
            "device_health": self.with_copies([self.health() for _ in range(800)]),
            "syslog_events": self.with_copies(
                [self.event(index) for index in range(1500)]
            ),
            "incidents": [self.incident(index) for index in range(300)],
            "incident_updates": self.with_copies(
                [self.update(index) for index in range(150)]
            ),
            "change_requests": [self.change(index) for index in range(120)],
            "issues": [self.issue(index) for index in range(150)],
            "csv_lines": self.csv_files("polls_", POLL)
            + self.csv_files("incidents_", INCIDENT),
        }

    def pick(self, *choices):
        return self.random.choice(choices)

    def or_null(self, value, null_rate: float = 0.08):
        return None if self.random.random() < null_rate else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        """Return a random timestamp on or near a five-minute boundary, so ties are common."""
        aligned_ts = START + timedelta(minutes=5 * self.random.randrange(HOURS * 12))
        return aligned_ts + timedelta(
            microseconds=self.pick(0, 0, 0, 0, 1, -1, 7_000_000, 90_500_000)
        )

    def arrival(self, event_ts: datetime) -> datetime:
        delay_hours = self.pick(0, 0, 0, 0, 0, 0.5, 2, 3, 3.001, 9, 30, -20)
        return event_ts + timedelta(hours=delay_hours)

    def device_id(self) -> str:
        return self.pick(
            "DEV-1", self.pick(*DEVICE_IDS), self.pick(*DEVICE_IDS, "DEV-99", "dev-2")
        )

    def item(self) -> str | None:
        name = self.pick(*HOSTNAMES) or "nothing"
        return self.pick(
            *(
                "sw-1",
                "sw-1",
                name,
                name.upper(),
                f" {name} ",
                f"{name.strip()}.net.example",
            ),
            *(f"A / {self.device_id()}", f"DEV-0 {self.device_id()}", f"to {name}x"),
            *(name[1:], f"{name[:2]}é{name[3:]}", "x axb y", "", " ", None),
        )

    def site(self, code: str) -> dict:
        return {
            "site_code": code,
            "region": {"A": "north", "B": ""}.get(code),
            "tier": 1,
        }

    def device(self, device_id: str, hostname: str | None) -> dict:
        return {
            "device_id": device_id,
            "hostname": hostname,
            "fqdn": self.pick(
                f"{hostname}.NET.example".strip(), hostname, "rt-7", None
            ),
            "device_class": self.pick(
                "core_router", "switch", "switch", "firewall", None
            ),
            "vendor": self.pick("one", "two", None),
            "site_code": self.pick("A", "A", "B", "C", "Z", None),
            "environment": self.pick("prod", "prod", "lab", None),
            "owning_team": self.pick("wan", "wan", "wan", "", None),
            "lifecycle_state": self.or_null("active"),
            "install_date": self.or_null(date(2020, self.random.randint(1, 3), 28)),
        }

    def exports(self) -> list[dict]:
        times = [datetime(2024, 3, 31, hour) for hour in (0, 2, 3, 15)] + [
            datetime(2024, 4, 1)
        ]
        return [
            {
                **self.device(device_id, self.pick(name, name, "old-sw")),
                "exported_ts": ts,
            }
            for ts in times
            for device_id, name in [*zip(DEVICE_IDS, HOSTNAMES), ("DEV-99", "nothing")]
            if self.random.random() < 0.8
        ]

    def interface(self, index: int) -> dict:
        return {
            "interface_id": f"IF-{index}",
            "device_id": self.or_null(self.device_id()) if index else "DEV-1",
            "if_name": self.or_null(f"eth{index}"),
            "if_description": self.pick(" Uplink ", "\t", "  ", "", None),
            "is_monitored": self.pick(True, True, True, False, None) if index else True,
            "circuit_id": self.or_null(f"CKT-{self.random.randrange(12)}", 0.2),
        }

    def poll(self) -> dict:
        metric_ts = self.moment()
        counters = ("in_errors", "out_errors", "in_discards", "out_discards")
        gauges = (
            "utilization_pct_in",
            "latency_ms_p50",
            "latency_ms_p95",
            "packet_loss_pct",
        )
        return {
            "interface_id": f"IF-{self.pick(0, *self.random.choices(range(32), k=2))}",
            "metric_ts": metric_ts,
            "received_ts": self.arrival(metric_ts),
            "utilization_pct_out": self.pick(
                0, 12.25, 40.5, 79.75, 80, 100, 130, -1, None
            ),
            "poll_status": self.pick(
                "ok", "ok", "ok", "ok", "timeout", "partial", "OK", "", None
            ),
            **{name: self.or_null(self.random.randrange(9)) for name in counters},
            **{name: self.or_null(self.gauge()) for name in gauges},
        }

    def gauge(self) -> float:
        return (
            float("nan")
            if self.random.random() < 0.003
            else self.random.randrange(400) / 4
        )

    def health(self) -> dict:
        return {
            "device_id": self.device_id(),
            "metric_ts": self.moment(),
            "cpu_pct": self.or_null(self.gauge()),
            "memory_pct": self.or_null(self.gauge()),
            "fan_state": self.pick("ok", "ok", "failed", "", None),
            "uptime_seconds": self.or_null(self.random.randrange(5)),
            "bgp_peers_established": self.or_null(self.random.randrange(4), 0.5),
        }

    def event(self, index: int) -> dict:
        burst_ts = START + timedelta(hours=6, seconds=60 * self.random.randrange(240))
        event_ts = self.pick(self.moment(), burst_ts)
        return {
            "event_id": index,
            "device_id": self.or_null(self.device_id()),
            "event_ts": self.or_null(event_ts),
            "received_ts": self.arrival(event_ts),
            "facility": self.pick("PORT", "PORT", None),
            "severity": self.pick(-1, 0, 3, 4, 4, 7, 99, None),
            "mnemonic": self.pick("UP", "DOWN", "down", "", None),
            "raw_message": self.pick(
                f"Port {index} is up", "two\nlines", "", " ", None
            ),
        }

    def incident(self, index: int) -> dict:
        opened_ts = self.moment() - timedelta(
            days=self.pick(0, 0, 0, 0, 0, 0, 0, -1, 2, 45)
        )
        resolved_ts = opened_ts + timedelta(seconds=self.pick(0, 1, -90, 9000))
        return {
            "incident_number": f"INC{index}",
            "opened_ts": self.or_null(opened_ts),
            "resolved_ts": self.or_null(resolved_ts, 0.3),
            "severity": self.pick("S1", "S1", "S2", "S2", "S3", "s1", None),
            "assignment_group": self.pick("wan", "noc", "", None),
            "short_description": self.or_null(
                f"{'.' * self.pick(0, 250)}{self.item()} is DOWN"
            ),
            "cmdb_ci": self.item(),
            "root_cause_category": self.pick("carrier", "hardware", "", None),
            "linked_change_number": self.or_null(
                f"CHG{self.random.randrange(140)}", 0.6
            ),
        }

    def update(self, index: int) -> dict:
        incident = self.incident(self.random.randrange(240, 330))
        return {**incident, "update_id": index, "received_ts": self.moment()}

    def change(self, index: int) -> dict:
        start = self.moment() - timedelta(days=self.pick(0, 0, 0, 0, 30, 4000))
        minutes = self.pick(0, 5, 30, 60, 240, -60, 60 * 24 * 31, 60 * 24 * 5000)
        end = start + timedelta(minutes=minutes)
        return {
            "change_number": f"CHG{index}",
            "planned_start_ts": self.or_null(start),
            "planned_end_ts": self.or_null(end),
            "actual_start_ts": self.pick(start, None),
            "actual_end_ts": self.pick(end, end + timedelta(minutes=5), None),
            "risk": self.pick("low", "medium", "high", None),
            "change_type": self.pick("normal", None),
            "implementer_group": self.pick("wan", None),
            "outcome": self.pick("successful", "failed", "backed_out", "Failed", None),
            "cmdb_ci": self.item(),
        }

    def issue(self, index: int) -> dict:
        return {
            "issue_key": f"NET-{index}",
            "created_ts": self.pick(START, self.moment(), None),
            "resolved_ts": self.or_null(self.moment(), 0.3),
            "epic_key": self.pick(f"NET-{index}", f"NET-{index + 1}", "NET-999", None),
            "linked_incident_number": self.pick(
                f"INC{self.random.randrange(90)}", "inc1", None
            ),
        }

    def csv_files(self, prefix: str, columns: dict[str, str]) -> list[dict]:
        names = list(columns)
        valid_header = ",".join(names)
        invalid_headers = [
            ",".join(reversed(names)),
            f"{valid_header}, Extra,extra",
            ",".join(names[1:]),
            "",
            None,
        ]
        rows = []
        for index, header in enumerate(
            [valid_header, valid_header.upper(), valid_header, *invalid_headers]
        ):
            body = [self.csv_line(columns) for _ in range(0 if index == 2 else 60)]
            body += [valid_header, "", " ", header or "", *body[:2]] if body else []
            rows += [
                {
                    "file_name": f"{prefix}{index} ü%.csv",
                    "line_no": line_no,
                    "line_text": text,
                }
                for line_no, text in enumerate([header, *body], start=1)
                if text is not None
            ]
        return rows

    def csv_line(self, columns: dict[str, str]) -> str:
        """Return a random CSV line, occasionally injecting malformed fields."""
        valid = {
            "string": (
                "plain",
                " Spaced ",
                '"a,b"',
                '"say ""hi"""',
                '""""',
                "#é\\",
                '"\\"',
                '""',
            ),
            "bigint": ("0", "-7", '"12"', "9223372036854775807"),
            "double": ("1.5", "-0.25", "3", '"2.0"'),
            "timestamp_ntz": ("2024-03-31 02:30:00", '"2024-02-29 23:59:59"'),
        }
        invalid = {
            "string": ('str"ay', '"open', '"a"b', "one,more"),
            "bigint": ("1.0", " 1", "n/a", "9223372036854775808", "1_000"),
            "double": ("NaN", "Infinity", "1.5d", "1.2.3", " 2"),
            "timestamp_ntz": (
                "2023-02-29 00:00:00",
                "2024-04-02T00:05:00",
                "2024-04-02",
                "now",
            ),
        }
        return ",".join(
            (
                self.pick(*invalid[dtype])
                if self.random.random() < 0.04
                else self.pick(*valid[dtype], "")
            )
            for dtype in columns.values()
        )
