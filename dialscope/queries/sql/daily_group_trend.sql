WITH calls AS (FROM {{enrich_calls}} WHERE data IS NOT NULL),
days AS (
    SELECT resourcegroupdesc, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS day
    FROM calls GROUP BY resourcegroupdesc
)
SELECT days.resourcegroupdesc, day AS data,
    count(*) FILTER (c.data = day) AS calls, count(answerdt) FILTER (c.data = day) AS answered,
    count(*) FILTER (c.data > day - 7) AS calls_7d, avg(atendida) FILTER (c.data > day - 7) AS answer_rate_7d,
    count(*) FILTER (c.data = day) / nullif(count(*) FILTER (c.data = day - 7), 0) AS week_ratio
FROM days LEFT JOIN calls c ON c.resourcegroupdesc = days.resourcegroupdesc AND c.data BETWEEN day - 7 AND day
GROUP BY days.resourcegroupdesc, day
