SELECT coalesce(callid::VARCHAR, 'SEM_CALLID') || '_' || coalesce(seqnum::VARCHAR, 'SEM_SEQNUM') AS chave_unica,
    count(*) AS row_count, count(DISTINCT c) AS versions, callid IS NULL OR seqnum IS NULL AS incomplete_key,
    min(callinsertdt) AS first_insert, max(callinsertdt) AS last_insert
FROM cdr_calls c
GROUP BY callid, seqnum
HAVING count(*) > 1
