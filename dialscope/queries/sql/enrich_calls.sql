SELECT coalesce(callid::VARCHAR, 'SEM_CALLID') || '_' || coalesce(seqnum::VARCHAR, 'SEM_SEQNUM') AS chave_unica,
    callstartdt, seqnum, callid, detectiondt, answerdt, wrapenddt, callinsertdt, callenddt,
    timephonestartingringing, dialednum, disp_c,
    coalesce(nullif(regexp_replace(disposition_desc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        'SEM_DISPOSITION') AS disposition_desc,
    coalesce(nullif(regexp_replace(resourcegroupdesc, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        'SEM_GRUPO') AS resourcegroupdesc,
    CASE WHEN answerdt >= timephonestartingringing
        THEN date_diff('microsecond', timephonestartingringing, answerdt) / 1e6 END AS ring_time_sec,
    CASE WHEN wrapenddt >= answerdt THEN date_diff('microsecond', answerdt, wrapenddt) / 1e6 END AS talk_time_sec,
    CASE WHEN callenddt >= callstartdt
        THEN date_diff('microsecond', callstartdt, callenddt) / 1e6 END AS call_duration_sec,
    CASE WHEN wrapenddt >= callenddt THEN date_diff('microsecond', callenddt, wrapenddt) / 1e6 END AS wrap_time_sec,
    (answerdt IS NOT NULL)::TINYINT AS atendida,
    coalesce(ring_time_sec <= 15, false)::TINYINT AS sla_15s,
    coalesce(ring_time_sec <= 30, false)::TINYINT AS sla_30s,
    hour(callstartdt)::INTEGER AS hora,
    callstartdt::DATE AS data
FROM cdr_calls
