-- The latest version of each attempt that has a whole key.
FROM cdr_calls
WHERE callid IS NOT NULL AND seqnum IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY callid, seqnum
    ORDER BY callinsertdt DESC NULLS LAST, callstartdt DESC NULLS LAST, detectiondt DESC NULLS LAST,
        answerdt DESC NULLS LAST, wrapenddt DESC NULLS LAST, callenddt DESC NULLS LAST,
        timephonestartingringing DESC NULLS LAST, dialednum DESC NULLS LAST, disp_c DESC NULLS LAST,
        disposition_desc DESC NULLS LAST, resourcegroupdesc DESC NULLS LAST
)
