"""Materializations, dependencies and build functions for the sixteen warehouse models."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame

from netweft.operators.checks import Suite, run_checks
from netweft.plans.correlation.model import CORRELATION, refresh_correlation
from netweft.plans.inventory.dimension import DEVICE_DIMENSION, build_device_dimension
from netweft.plans.inventory.history import (
    DEVICE_HISTORY,
    to_inventory_export,
    merge_exports_into_history,
)
from netweft.plans.metrics.spine import (
    TIME_SPINE,
    get_default_as_of,
    build_hourly_spine,
)
from netweft.plans.resolution.resolver import publish_resolution
from netweft.plans.staging.models import STAGING_MODELS, Staged
from netweft.plans.staging.views import publish_staging_view
from netweft.plans.telemetry.rollup import (
    HOURLY_ROLLUP,
    PERFORMANCE,
    refresh_performance,
    refresh_rollup,
)
from netweft.session import submit
from netweft.settings import DEFAULTS, Settings
from netweft.sources.scratch import materialize
from netweft.sources.tables import Warehouse, publish_view

STORED_MODELS = (
    TIME_SPINE,
    DEVICE_HISTORY,
    DEVICE_DIMENSION,
    HOURLY_ROLLUP,
    PERFORMANCE,
    CORRELATION,
)


@dataclass(frozen=True)
class Model:
    """A model definition. `build` publishes or writes the model, then reads it back."""

    materialization: str
    parents: tuple[str, ...]
    build: Callable[[BuildRun], DataFrame]


class BuildRun:
    """A single build over a set of sources. Models are built lazily, in dependency order."""

    def __init__(
        self,
        staged: Staged,
        warehouse: Warehouse,
        settings: Settings = DEFAULTS,
        as_of: datetime | None = None,
        full_refresh: bool = False,
    ) -> None:
        self.staged = staged
        self.warehouse = warehouse
        self.settings = settings
        self.full_refresh = full_refresh
        self._as_of = as_of
        self._as_of_lock = Lock()
        self._built: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in MODELS}

    @property
    def as_of(self) -> datetime:
        with self._as_of_lock:
            self._as_of = self._as_of or get_default_as_of(self.staged)
            return self._as_of

    def model(self, name: str) -> DataFrame:
        """Return the DataFrame for a model or raw source, building the model on first access."""
        if name not in MODELS:
            return self.staged.raw[name]
        for parent in MODELS[name].parents:
            self.model(parent)
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = MODELS[name].build(self)
            return self._built[name]

    def check(self, suite: Suite) -> DataFrame:
        """Build a suite's models concurrently, then run all of its checks as one query."""
        with ThreadPoolExecutor(len(suite)) as pool:
            futures = [
                submit(pool, self.warehouse.spark, self.model, name) for name in suite
            ]
        for future in futures:
            future.result()
        return run_checks(suite, self.model)


def publish_models(staged: Staged, warehouse: Warehouse) -> list[str]:
    """Register all view models and existing model tables as SQL views, and return their names."""
    for name in STAGING_MODELS:
        publish_staging_view(staged, name)
    publish_resolution(staged)
    existing_tables = [
        table for table in map(warehouse.table, STORED_MODELS) if table.exists()
    ]
    for table in existing_tables:
        publish_view(table.read(), table.spec.name)
    return [
        *STAGING_MODELS,
        "ci_resolved",
        *(table.spec.name for table in existing_tables),
    ]


def with_ancestors(names: Iterable[str]) -> list[str]:
    """Return the named models and their upstream dependencies in topological order."""
    selected = set(names)
    unknown = sorted(selected.difference(MODELS))
    if unknown:
        raise ValueError(
            f"unknown model {', '.join(unknown)}; choose from {', '.join(MODELS)}"
        )
    for name in reversed(list(MODELS)):
        if name in selected:
            selected.update(MODELS[name].parents)
    return [name for name in MODELS if name in selected]


def _make_staging_model(name: str) -> Model:
    return Model("view", (), lambda run: publish_staging_view(run.staged, name))


def _build_resolution(run: BuildRun) -> DataFrame:
    # Materialize once per run: the quality gate, the checks and the correlation all read this view.
    return materialize(publish_resolution(run.staged))


def _build_dimension(run: BuildRun) -> DataFrame:
    return (
        run.warehouse.table(DEVICE_DIMENSION)
        .replace(build_device_dimension(run.staged))
        .read()
    )


def _build_time_spine(run: BuildRun) -> DataFrame:
    spine_df = build_hourly_spine(run.warehouse.spark, run.as_of)
    return run.warehouse.table(TIME_SPINE).replace(spine_df).read()


def _build_history(run: BuildRun) -> DataFrame:
    return merge_exports_into_history(
        run.warehouse, to_inventory_export(run.staged.raw["devices"], run.as_of)
    ).read()


def _build_rollup(run: BuildRun) -> DataFrame:
    return refresh_rollup(
        run.warehouse, run.staged, run.settings, run.full_refresh
    ).read()


def _build_performance(run: BuildRun) -> DataFrame:
    return refresh_performance(
        run.warehouse, run.staged, run.settings, run.full_refresh
    ).read()


def _build_correlation(run: BuildRun) -> DataFrame:
    return refresh_correlation(
        run.warehouse,
        run.staged,
        run.settings,
        run.full_refresh,
        run.model("ci_resolved"),
    ).read()


# Keep in topological order: every model must be listed after its parents.
MODELS: Mapping[str, Model] = {
    **{name: _make_staging_model(name) for name in STAGING_MODELS},
    "time_spine_hourly": Model("table", (), _build_time_spine),
    "device_snapshot": Model("snapshot", (), _build_history),
    "ci_resolved": Model("view", ("stage_incident", "stage_device"), _build_resolution),
    "dim_device": Model(
        "table", ("stage_device", "stage_site", "stage_interface"), _build_dimension
    ),
    "interface_metric_hourly": Model(
        "incremental", ("stage_interface_metric",), _build_rollup
    ),
    "interface_performance_hourly": Model(
        "incremental",
        ("interface_metric_hourly", "stage_interface", "dim_device"),
        _build_performance,
    ),
    "incident_telemetry_correlation": Model(
        "incremental",
        (
            "ci_resolved",
            "stage_incident",
            "stage_device",
            "stage_interface",
            "stage_interface_metric",
            "stage_syslog_event",
            "stage_change_request",
        ),
        _build_correlation,
    ),
}
