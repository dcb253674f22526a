WITH attempts AS (
    SELECT *, min(seqnum) FILTER (won) OVER (PARTITION BY callid) AS first_won
    FROM (
        SELECT callid, seqnum, bool_or(answerdt IS NOT NULL) AS won
        FROM cdr_calls WHERE callid IS NOT NULL AND seqnum IS NOT NULL GROUP BY ALL
    )
)
SELECT seqnum, count(*) AS attempts, count(*) FILTER (won) AS answered, answered / count(*) AS answer_rate,
    count(*) FILTER (seqnum = first_won) AS first_answers,
    sum(first_answers) OVER (ORDER BY seqnum) / (SELECT count(DISTINCT callid) FROM attempts) AS cumulative_reach
FROM attempts
GROUP BY seqnum
