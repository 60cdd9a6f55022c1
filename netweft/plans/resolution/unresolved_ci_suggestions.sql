-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
WITH items AS (
    SELECT lower(trim(cmdb_ci_raw, ' ')) AS cmdb_ci_clean, count(*) AS incident_count
    FROM $ci_resolved
    WHERE NOT is_resolved AND cmdb_ci_clean <> ''
    GROUP BY ALL
),
pairs AS (
    SELECT cmdb_ci_clean, device_id, hostname,
           array_to_string(list_distinct(string_split(cmdb_ci_clean || hostname, '')), '') AS used,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes (code)) AS bytes
    FROM items
    JOIN $stage_device ON hostname <> '' AND abs(length(hostname) - length(cmdb_ci_clean)) <= 2
),
nearest AS (
    SELECT DISTINCT ON (cmdb_ci_clean)
           cmdb_ci_clean, device_id AS suggested_device_id, hostname AS suggested_hostname,
           levenshtein(translate(cmdb_ci_clean, used, bytes), translate(hostname, used, bytes))::INT
               AS edit_distance
    FROM pairs
    WHERE edit_distance <= 2
    ORDER BY cmdb_ci_clean, edit_distance, device_id
)
SELECT * FROM items LEFT JOIN nearest USING (cmdb_ci_clean)
