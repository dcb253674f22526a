SELECT record_id,
    max(as_time) FILTER (coluna = 'callstartdt') AS callstartdt,
    max(as_integer) FILTER (coluna = 'seqnum') AS seqnum,
    max(as_integer) FILTER (coluna = 'callid') AS callid,
    max(as_time) FILTER (coluna = 'detectiondt') AS detectiondt,
    max(as_time) FILTER (coluna = 'answerdt') AS answerdt,
    max(as_time) FILTER (coluna = 'wrapenddt') AS wrapenddt,
    max(as_time) FILTER (coluna = 'callinsertdt') AS callinsertdt,
    max(as_time) FILTER (coluna = 'callenddt') AS callenddt,
    max(as_time) FILTER (coluna = 'timephonestartingringing') AS timephonestartingringing,
    max(text) FILTER (coluna = 'dialednum') AS dialednum,
    max(text) FILTER (coluna = 'disp_c') AS disp_c,
    max(text) FILTER (coluna = 'disposition_desc') AS disposition_desc,
    max(text) FILTER (coluna = 'resourcegroupdesc') AS resourcegroupdesc
FROM {{record_readings}}
GROUP BY record_id
