-- With one inventory in both runs, the performance table simply follows the rollup.
WITH hours AS $incremental_hourly_rollup
SELECT metric_hour, count(*) AS rollup_rows, sum(hours.poll_count)::BIGINT AS rollup_polls,
       count(p.poll_count) AS performance_rows,
       coalesce(sum(p.poll_count), 0)::BIGINT AS performance_polls
FROM hours LEFT JOIN $performance_of_hours AS p USING (interface_id, metric_hour)
GROUP BY ALL
