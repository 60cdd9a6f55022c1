SELECT incident_number,
       CASE WHEN was.device_id IS NULL THEN 'missing'
            WHEN now.device_id IS NULL THEN 'obsolete'
            WHEN abs(was.avg_util_out_prior_window - now.avg_util_out_prior_window) > 1e-9
                 OR struct_update(was, avg_util_out_prior_window := 0)
                     IS DISTINCT FROM struct_update(now, avg_util_out_prior_window := 0)
                THEN 'outdated'
       END AS defect
FROM $incremental_correlation AS was
FULL JOIN $current_correlation AS now USING (incident_number)
WHERE defect IS NOT NULL
