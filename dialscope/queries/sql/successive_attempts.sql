-- Each current attempt, treated, as `this`, with the `next` one of its call.
WITH current_calls AS {{current_calls}},
attempts AS (WITH cdr_calls AS (FROM current_calls) FROM {{enrich_calls}})
SELECT attempts AS this, lead(attempts) OVER (PARTITION BY callid ORDER BY seqnum) AS next
FROM attempts
