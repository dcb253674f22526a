WITH delivered AS (
    SELECT callstartdt::DATE AS data, count(*) AS calls, count(answerdt) / count(*) AS rate FROM cdr_calls GROUP BY data
),
kept AS (
    SELECT callstartdt::DATE AS data, count(*) AS calls, count(answerdt) / count(*) AS rate
    FROM (FROM {{current_calls}} UNION ALL FROM cdr_calls WHERE callid IS NULL OR seqnum IS NULL)
    GROUP BY data
)
SELECT delivered.data, delivered.calls AS delivered_calls, delivered.rate AS delivered_rate,
    coalesce(kept.calls, 0) AS current_calls, kept.rate AS current_rate
FROM delivered LEFT JOIN kept ON kept.data IS NOT DISTINCT FROM delivered.data
