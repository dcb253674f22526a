SELECT resourcegroupdesc, limit_sec::INTEGER AS limit_sec, count(*) AS answered,
    count(*) FILTER (ring_time_sec <= limit_sec) AS within_limit, within_limit / answered AS sla_rate
FROM (SELECT *, unnest(range(5, 61, 5)) AS limit_sec FROM {{enrich_calls}} WHERE atendida = 1)
GROUP BY resourcegroupdesc, limit_sec
