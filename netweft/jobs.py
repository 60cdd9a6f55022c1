"""Job registry. Each job takes a session and a source directory, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from netweft.learning import incident_risk, load_profiles, root_cause
from netweft.plans.correlation import changes, drilldown, evidence, model
from netweft.plans.ingest import growth, loads
from netweft.plans.inventory import dimension, history, topology
from netweft.plans.metrics import reports, requests, spine
from netweft.plans.quality import clean_sources, freshness, quarantine, violations
from netweft.plans.resolution import audit, rates, resolver
from netweft.plans.staging import views
from netweft.plans.syslog import storms, templates, volume
from netweft.plans.telemetry import availability, capacity, health, rollup
from netweft.plans.tickets import change_windows, clusters, feed, workload
from netweft.plans.warehouse import builds, replays
from netweft.streaming import inventory, polls, syslog, tickets

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        builds.source_quality_report,
        builds.staging_build,
        builds.mart_quality_report,
        builds.warehouse_build,
        builds.gated_build,
        clean_sources.source_quarantine_build,
        replays.warehouse_refresh,
        replays.incremental_hourly_rollup,
        replays.full_refresh_repair,
        replays.incremental_interface_performance,
        replays.refresh_restart,
        replays.incremental_correlation,
        replays.correlation_refresh_repair,
        views.stage_site,
        views.stage_device,
        views.stage_interface,
        views.stage_interface_metric,
        views.stage_device_health,
        views.stage_syslog_event,
        views.stage_incident,
        views.stage_change_request,
        views.stage_issue,
        loads.csv_ingest_polls,
        loads.csv_ingest_incidents,
        loads.csv_load_report,
        growth.raw_poll_append,
        audit.match_candidates,
        audit.ci_crosswalk,
        audit.ci_resolved_as_of,
        audit.unresolved_ci_suggestions,
        audit.ambiguous_hostnames,
        rates.resolution_summary,
        rates.check_resolution_rate,
        rates.match_method_share,
        rates.resolver_tier_ablation,
        resolver.ci_resolved,
        dimension.interface_counts,
        dimension.dim_device,
        history.device_snapshot,
        history.device_as_of,
        history.device_name_history,
        topology.hops_to_core,
        availability.poll_gaps,
        availability.interface_availability,
        availability.polling_mismatches,
        capacity.busiest_interfaces,
        capacity.circuit_p95_utilization,
        capacity.congestion_episodes,
        capacity.utilization_anomalies,
        capacity.utilization_forecast,
        capacity.approx_latency_percentiles,
        health.device_health_hourly,
        health.device_reboots,
        rollup.interface_metric_hourly,
        rollup.interface_performance_hourly,
        changes.change_overlap,
        changes.change_window_matches,
        changes.change_scorecard,
        changes.change_telemetry_impact,
        drilldown.precursor_telemetry,
        drilldown.precursor_syslog,
        drilldown.incident_health_correlation,
        evidence.telemetry_coverage,
        evidence.telemetry_gap_reasons,
        evidence.precursor_signal,
        evidence.precursor_lift,
        evidence.lookback_sensitivity,
        model.incident_scope,
        model.incident_telemetry_correlation,
        change_windows.change_collisions,
        clusters.ticket_clusters,
        feed.incident_merge_upsert,
        workload.open_incident_backlog,
        workload.incident_followup_issues,
        workload.repeat_incidents,
        storms.syslog_storms,
        templates.syslog_template_mining,
        templates.relay_message_templates,
        volume.approx_distinct_alerting_devices,
        volume.approx_noisy_syslog_sources,
        reports.metric_totals,
        reports.device_count_by_dimension,
        reports.interface_metrics_by_dimension,
        reports.incident_metrics_by_dimension,
        reports.incident_metrics_by_time,
        reports.incident_metrics_cube,
        reports.cross_fact_metrics,
        spine.time_spine_hourly,
        spine.metrics_on_spine,
        requests.gap_filled_metrics,
        freshness.source_freshness,
        freshness.late_arrival_profile,
        quarantine.poll_quarantine,
        violations.check_unique,
        violations.check_not_null,
        violations.check_accepted_values,
        violations.check_relationships,
        violations.check_accepted_range,
        violations.check_unique_combination,
        violations.orphan_references,
        inventory.stream_device_snapshot,
        polls.stream_hourly_rollup,
        polls.stream_interface_performance,
        polls.stream_interface_freshness,
        syslog.stream_critical_syslog_windows,
        syslog.stream_incident_syslog_join,
        tickets.stream_incident_correlation,
        incident_risk.incident_risk_model,
        load_profiles.interface_load_clusters,
        root_cause.root_cause_classifier,
    )
}


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if name not in JOBS:
        raise AttributeError(f"there is no job {name!r}")
    return JOBS[name]
