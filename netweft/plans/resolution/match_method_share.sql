SELECT match_method, count(*) AS n,
       floor(10000 * n / (SELECT count(*) FROM incidents) + 0.5) / 100 AS pct,
       (row_number() OVER (ORDER BY count(*) DESC, match_method))::INT AS method_rank
FROM $ci_resolved
GROUP BY match_method
ORDER BY method_rank
