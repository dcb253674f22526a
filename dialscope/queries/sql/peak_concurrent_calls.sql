WITH pieces AS (
    SELECT resourcegroupdesc, hour_start, greatest(callstartdt, hour_start) AS opens,
        least(callenddt, hour_start + INTERVAL 1 HOUR) AS closes
    FROM (
        SELECT *, unnest(range(date_trunc('hour', callstartdt), callenddt, INTERVAL 1 HOUR)) AS hour_start
        FROM {{enrich_calls}} WHERE call_duration_sec > 0 AND call_duration_sec <= 86400
    )
),
held AS (
    SELECT resourcegroupdesc, hour_start, instant, count(*) AS lines
    FROM (SELECT DISTINCT resourcegroupdesc, hour_start, opens AS instant FROM pieces)
    JOIN pieces USING (resourcegroupdesc, hour_start)
    WHERE opens <= instant AND instant < closes
    GROUP BY ALL
)
FROM (SELECT resourcegroupdesc, hour_start, max(lines) AS peak_calls FROM held GROUP BY ALL)
JOIN (
    SELECT resourcegroupdesc, hour_start, sum(date_diff('microsecond', opens, closes)) / 1e6 AS line_seconds
    FROM pieces GROUP BY ALL
) USING (resourcegroupdesc, hour_start)
