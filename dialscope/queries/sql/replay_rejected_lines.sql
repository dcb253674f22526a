WITH placed AS (
    SELECT line_id, line_id = max(line_id) OVER file AND try(decode(line_bytes)) IS NULL AS torn,
        CASE WHEN line_id = min(line_id) OVER file THEN regexp_replace(hex(line_bytes), '^EFBBBF', '')
            ELSE hex(line_bytes) END AS digits
    FROM cdr_lines
    WINDOW file AS (PARTITION BY file_name)
),
decoded AS (
    SELECT *, {{null_words}} AS null_words, coalesce(
        try(decode(unhex(digits))),
        array_to_string(list_transform(regexp_extract_all(digits, '..'), lambda byte: chr(('0x' || byte)::INT)), '')
    ) AS line
    FROM {{quarantine_rejected_lines}} JOIN placed USING (line_id)
),
judged AS MATERIALIZED (
    SELECT line_id, file_name, reason,
        list_transform(
            regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
            lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS f,
        CASE WHEN torn THEN 'TORN'
            WHEN NOT list_has_all(null_words, f[14:]) THEN 'TOO_MANY_FIELDS'
            WHEN list_contains(null_words, f[1]) THEN 'NO_START' ELSE 'RECOVERED' END AS replay_status
    FROM decoded
),
recovered AS (
    SELECT line_id AS record_id, file_name, f[1] AS callstartdt, f[2] AS seqnum, f[3] AS callid, f[4] AS detectiondt,
        f[5] AS answerdt, f[6] AS wrapenddt, f[7] AS callinsertdt, f[8] AS callenddt,
        f[9] AS timephonestartingringing, f[10] AS dialednum, line_id::VARCHAR AS disp_c, f[12] AS disposition_desc,
        f[13] AS resourcegroupdesc
    FROM judged WHERE replay_status = 'RECOVERED'
),
-- The line's id travels through the treatment in the outcome code, which is not shown.
treated AS (WITH cdr_calls AS (WITH cdr_text AS (FROM recovered) FROM {{parse_call_fields}}) FROM {{enrich_calls}})
SELECT line_id, file_name, reason, replay_status, chave_unica, callstartdt, dialednum, disposition_desc,
    resourcegroupdesc, atendida
FROM judged LEFT JOIN treated ON disp_c = line_id::VARCHAR
