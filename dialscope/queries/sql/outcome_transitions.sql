SELECT this.disposition_desc AS from_outcome, next.disposition_desc AS to_outcome, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY from_outcome) AS from_share,
    count(*) FILTER (this.dialednum <> next.dialednum) AS number_changes,
    avg(date_diff('microsecond', this.callenddt, next.callstartdt) / 1e6)
        FILTER (next.callstartdt >= this.callenddt) AS mean_wait_sec
FROM {{successive_attempts}}
WHERE next.callid IS NOT NULL
GROUP BY from_outcome, to_outcome
