WITH declared (prefix, expected) AS (VALUES
    ('polls_', ['interface_id', 'metric_ts', 'in_octets', 'out_octets', 'in_errors', 'out_errors',
                'in_discards', 'out_discards', 'utilization_pct_in', 'utilization_pct_out',
                'latency_ms_p50', 'latency_ms_p95', 'packet_loss_pct', 'poll_status']),
    ('incidents_', ['incident_number', 'opened_ts', 'resolved_ts', 'closed_ts', 'severity',
                    'assignment_group', 'short_description', 'cmdb_ci', 'close_code',
                    'root_cause_category', 'linked_change_number'])
),
files AS (
    SELECT file_name, expected,
           coalesce(string_split(lower(max(line_text) FILTER (line_no = 1)), ','), []) AS found,
           count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines
    FROM csv_lines JOIN declared ON starts_with(file_name, prefix)
    GROUP BY file_name, expected
),
loads AS (
    SELECT file_name, count(*) AS n
    FROM (SELECT file_name FROM $csv_ingest_polls
          UNION ALL SELECT file_name FROM $csv_ingest_incidents)
    GROUP BY ALL
)
SELECT file_name, found = expected AS header_ok,
       coalesce(array_to_string(list_sort([x FOR x IN expected IF x NOT IN found]), ','), '')
           AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([x FOR x IN found IF x NOT IN expected])), ','), '')
           AS unexpected_columns,
       data_lines, coalesce(n, 0) AS loaded_lines, data_lines - loaded_lines AS rejected_lines
FROM files LEFT JOIN loads USING (file_name)
