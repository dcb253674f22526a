WITH RECURSIVE search AS (
    SELECT resourcegroupdesc, date_trunc('hour', callstartdt) AS hour_start, count(*) AS calls,
        avg(talk_time_sec) AS mean_talk_sec, sum(talk_time_sec) / 3600 AS erlangs,
        0::BIGINT AS agents, 1::DOUBLE AS blocking, 0::DOUBLE AS service_level
    FROM {{enrich_calls}} WHERE data IS NOT NULL AND talk_time_sec > 0 AND talk_time_sec <= 86400
    GROUP BY resourcegroupdesc, hour_start
    UNION ALL
    SELECT resourcegroupdesc, hour_start, calls, mean_talk_sec, erlangs,
        agents + 1 AS n, erlangs * blocking / (n + erlangs * blocking) AS b,
        CASE WHEN n > erlangs THEN 1 - b / (1 - erlangs / n * (1 - b)) * exp(-(n - erlangs) * 15 / mean_talk_sec) ELSE 0 END
    FROM search WHERE service_level < 0.8
)
SELECT * EXCLUDE (blocking) FROM search WHERE service_level >= 0.8
