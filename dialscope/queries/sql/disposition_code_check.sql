SELECT c.disp_c, c.disposition_desc, listed.disposition_desc AS expected_desc,
    CASE WHEN c.disp_c IS NULL THEN 'NO_CODE' WHEN listed.disp_c IS NULL THEN 'UNKNOWN_CODE'
        WHEN c.disposition_desc = listed.disposition_desc THEN 'MATCH' ELSE 'MISMATCH' END AS verdict,
    count(*) AS row_count
FROM {{enrich_calls}} c LEFT JOIN disposition_codes listed ON listed.disp_c = c.disp_c
GROUP BY ALL
