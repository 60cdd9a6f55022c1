"""Configurable business rules and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Settings:
    """Parameters shared by the models.

    Attributes:
        lookback_hours: Length of the window before an incident that is searched for precursors.
        severities: Incident severity codes that count as severe, matched exactly.
        min_resolution_rate: Minimum fraction of incidents that must resolve to a device.
        late_data_hours: How long after its event time a reading may still update its hourly rollup.
        elevated_utilization_pct: Outbound utilization at or above which a link counts as congested.
        warn_after_hours: Age past which a feed is reported as stale.
        error_after_hours: Age past which a stale feed is an error.
    """

    lookback_hours: float = 1
    severities: tuple[str, ...] = ("S1", "S2")
    min_resolution_rate: float = 0.8
    late_data_hours: int = 3
    elevated_utilization_pct: float = 80
    warn_after_hours: float = 12
    error_after_hours: float = 24

    def __post_init__(self) -> None:
        if self.lookback_hours <= 0:
            raise ValueError("lookback_hours must be positive")
        if isinstance(self.severities, str) or not self.severities:
            raise ValueError(
                "severities must be a non-empty sequence of severity codes"
            )
        if not 0 <= self.min_resolution_rate <= 1:
            raise ValueError("min_resolution_rate must lie between 0 and 1")
        # A mid-hour cutoff would overwrite that hour with a partial aggregate of its polls.
        if self.late_data_hours < 0 or self.late_data_hours != int(
            self.late_data_hours
        ):
            raise ValueError(
                "late_data_hours must be a whole number of hours, zero or more"
            )
        if self.warn_after_hours > self.error_after_hours:
            raise ValueError("warn_after_hours must not exceed error_after_hours")

    @property
    def lookback(self) -> timedelta:
        return timedelta(hours=self.lookback_hours)

    @property
    def lateness(self) -> timedelta:
        return timedelta(hours=self.late_data_hours)


DEFAULTS = Settings()
