WITH spans AS (
    SELECT coalesce(nullif(regexp_replace(resourcegroupdesc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        'SEM_GRUPO') AS team, agent_id, shift_start AS begins, shift_end AS ends
    FROM agent_shifts
    UNION ALL
    SELECT resourcegroupdesc, NULL, answerdt, wrapenddt FROM {{enrich_calls}}
),
pieces AS (
    SELECT team, agent_id, hour_start, greatest(begins, hour_start) AS opens,
        least(ends, hour_start + INTERVAL 1 HOUR) AS closes
    FROM (
        SELECT *, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hour_start
        FROM spans WHERE ends > begins AND ends <= begins + INTERVAL 24 HOUR
    )
),
stretches AS (
    SELECT team, agent_id, hour_start, instant AS opens,
        lead(instant) OVER (PARTITION BY team, agent_id, hour_start ORDER BY instant) AS closes
    FROM (SELECT DISTINCT team, agent_id, hour_start, unnest([opens, closes]) AS instant FROM pieces)
),
counted AS (
    FROM stretches s WHERE EXISTS (
        FROM pieces p WHERE p.team = s.team AND p.agent_id = s.agent_id AND p.opens <= s.opens AND s.closes <= p.closes
    )
    UNION ALL
    FROM pieces WHERE agent_id IS NULL
)
SELECT team AS resourcegroupdesc, hour_start, count(DISTINCT agent_id) AS agents,
    coalesce(sum(date_diff('microsecond', opens, closes)) FILTER (agent_id IS NOT NULL), 0) / 1e6 AS staffed_seconds,
    coalesce(sum(date_diff('microsecond', opens, closes)) FILTER (agent_id IS NULL), 0) / 1e6 AS talk_seconds,
    talk_seconds / nullif(staffed_seconds, 0) AS occupancy
FROM counted
GROUP BY team, hour_start
