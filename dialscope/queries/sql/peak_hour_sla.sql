WITH calls AS (
    SELECT *, hora IN (10, 11, 12) AS peak, count(*) OVER (PARTITION BY data, hora) AS load
    FROM {{enrich_calls}} WHERE data IS NOT NULL
),
hours AS (
    SELECT resourcegroupdesc, data, hora, load, sum(sla_15s) / count(*) AS rate FROM calls WHERE atendida = 1 GROUP BY ALL
),
correlations AS (
    SELECT resourcegroupdesc, corr(load, rate) AS load_correlation FROM hours
    GROUP BY ALL HAVING count(DISTINCT load) > 1 AND count(DISTINCT rate) > 1
)
SELECT resourcegroupdesc, count(*) FILTER (peak) AS peak_calls, count(*) FILTER (NOT peak) AS other_calls,
    avg(sla_15s) FILTER (peak AND atendida = 1) AS peak_sla, avg(sla_15s) FILTER (NOT peak AND atendida = 1) AS other_sla,
    peak_sla - other_sla AS sla_gap, load_correlation
FROM calls LEFT JOIN correlations USING (resourcegroupdesc)
GROUP BY resourcegroupdesc, load_correlation
