WITH cdr_calls AS MATERIALIZED {{parse_call_fields}},
lines (report, ordinal, hora, label, amount) AS (
    SELECT 'executive_summary', list_position(['Tot', 'Cha', 'Wra', 'SLA'], metrica[:3]), NULL, metrica, valor
    FROM {{executive_summary}}
    UNION ALL
    SELECT 'quality_report', list_position(['total', 'calli', 'calls', 'wrap_', 'dupli'], metrica[:5]), NULL, metrica, valor
    FROM {{quality_report}}
    UNION ALL
    SELECT 'column_profile',
        list_position(['callstartdt', 'seqnum', 'callid', 'detectiondt', 'answerdt', 'wrapenddt', 'callinsertdt',
            'callenddt', 'timephonestartingringing', 'dialednum', 'disp_c', 'disposition_desc', 'resourcegroupdesc'], coluna),
        NULL, coluna, valores_preenchidos
    FROM {{column_profile}}
    UNION ALL
    SELECT 'hour_anomalies', row_number() OVER (ORDER BY hora NULLS LAST), hora, NULL, total_chamadas
    FROM {{hour_anomalies}}
    UNION ALL
    SELECT 'group_anomalies', row_number() OVER (ORDER BY total_chamadas DESC, resourcegroupdesc),
        NULL, resourcegroupdesc, total_chamadas
    FROM {{group_anomalies}}
    UNION ALL
    SELECT 'hour_group_anomalies', row_number() OVER (ORDER BY resourcegroupdesc, hora NULLS LAST),
        hora, resourcegroupdesc, total_chamadas
    FROM {{hour_group_anomalies}}
    UNION ALL
    SELECT 'disposition_share', row_number() OVER (ORDER BY total_chamadas DESC, disposition_desc),
        NULL, disposition_desc, total_chamadas
    FROM {{disposition_share}}
    UNION ALL
    SELECT 'disposition_share_by_hour', row_number() OVER (ORDER BY hora NULLS LAST, total_chamadas DESC, disposition_desc),
        hora, disposition_desc, total_chamadas
    FROM {{disposition_share_by_hour}}
)
FROM lines
