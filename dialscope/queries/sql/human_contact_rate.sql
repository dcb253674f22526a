SELECT data, resourcegroupdesc, count(*) AS calls, count(answerdt) AS answered,
    count(answerdt) FILTER (outcome_class = 'HUMAN') AS human_calls,
    count(answerdt) FILTER (outcome_class = 'MACHINE') AS machine_calls,
    answered - human_calls - machine_calls AS unclear_calls,
    human_calls / calls AS human_rate, machine_calls / nullif(answered, 0) AS machine_share
FROM {{enrich_calls}} LEFT JOIN disposition_codes USING (disp_c)
GROUP BY data, resourcegroupdesc
