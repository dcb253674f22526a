WITH breaches AS (
    SELECT resourcegroupdesc, date_trunc('hour', callstartdt) AS hour_start, count(*) AS answers, sum(sla_15s) AS in_time
    FROM {{enrich_calls}} WHERE data IS NOT NULL AND atendida = 1
    GROUP BY ALL HAVING in_time * 5 < answers * 4
),
marked AS (
    SELECT *, hour_start - INTERVAL 1 HOUR
        IS DISTINCT FROM lag(hour_start) OVER (PARTITION BY resourcegroupdesc ORDER BY hour_start) AS opens
    FROM breaches
)
SELECT resourcegroupdesc, episode_start, max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*) AS breach_hours,
    sum(answers)::BIGINT AS answered, sum(in_time) / sum(answers) AS sla_rate
FROM (
    SELECT *, max(hour_start) FILTER (opens) OVER (PARTITION BY resourcegroupdesc ORDER BY hour_start) AS episode_start
    FROM marked
)
GROUP BY resourcegroupdesc, episode_start
