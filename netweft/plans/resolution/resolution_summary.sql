SELECT count(*) AS incidents, count(*) FILTER (is_resolved) AS resolved,
       incidents - resolved AS unresolved,
       floor(10000 * resolved / nullif(incidents, 0) + 0.5) / 100 AS pct
FROM $ci_resolved
