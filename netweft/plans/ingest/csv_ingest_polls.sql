SELECT f[1] AS interface_id, TRY_CAST(f[2] AS TIMESTAMP) AS metric_ts,
       counters[1] AS in_octets, counters[2] AS out_octets, counters[3] AS in_errors,
       counters[4] AS out_errors, counters[5] AS in_discards, counters[6] AS out_discards,
       gauges[1] AS utilization_pct_in, gauges[2] AS utilization_pct_out,
       gauges[3] AS latency_ms_p50, gauges[4] AS latency_ms_p95, gauges[5] AS packet_loss_pct,
       f[14] AS poll_status, file_name
FROM (
    SELECT *,
           [if(x SIMILAR TO '[+-]?\d+', TRY_CAST(x AS BIGINT), NULL) FOR x IN f[3:8]] AS counters,
           [if(x SIMILAR TO '[\d.eE+-]+', TRY_CAST(x AS DOUBLE), NULL) FOR x IN f[9:13]] AS gauges
    FROM $csv_fields
)
WHERE starts_with(file_name, 'polls_') AND len(f) = 14
  AND header = 'interface_id,metric_ts,in_octets,out_octets,in_errors,out_errors,in_discards,'
      || 'out_discards,utilization_pct_in,utilization_pct_out,latency_ms_p50,latency_ms_p95,'
      || 'packet_loss_pct,poll_status'
  AND f[2] IS NOT DISTINCT FROM strftime(TRY_CAST(f[2] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
  AND list_count(counters) + list_count(gauges) = list_count(f[3:13])
