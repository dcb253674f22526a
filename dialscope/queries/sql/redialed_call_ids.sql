SELECT callid, count(DISTINCT dialednum) AS number_count, count(*) AS row_count,
    bool_or(answerdt IS NOT NULL) AS answered, min(callstartdt) AS first_start, max(callstartdt) AS last_start
FROM cdr_calls
WHERE callid IS NOT NULL
GROUP BY callid
HAVING number_count > 1
