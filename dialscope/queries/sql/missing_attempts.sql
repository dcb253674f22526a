WITH numbered AS (
    SELECT callid, max(seqnum) AS last_seqnum, sum(skipped)::BIGINT AS gaps
    FROM (
        SELECT *, greatest(seqnum - lag(seqnum, 1, 0) OVER (PARTITION BY callid ORDER BY seqnum) - 1, 0) AS skipped
        FROM cdr_calls WHERE callid IS NOT NULL AND seqnum >= 1
    )
    GROUP BY callid
),
whole AS (
    SELECT callid, min(callstartdt) AS first_start,
        count(DISTINCT [callstartdt]) FILTER (seqnum IS NULL) AS unnumbered
    FROM cdr_calls WHERE seqnum >= 1 OR seqnum IS NULL
    GROUP BY callid
)
SELECT callid, first_start, last_seqnum, gaps, unnumbered, gaps - unnumbered AS missing
FROM numbered JOIN whole USING (callid)
WHERE gaps > unnumbered
