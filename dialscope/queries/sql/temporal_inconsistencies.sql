WITH lengths AS (
    SELECT date_diff('microsecond', timephonestartingringing, answerdt) AS ring_time_sec,
        date_diff('microsecond', answerdt, wrapenddt) AS talk_time_sec,
        date_diff('microsecond', callstartdt, callenddt) AS call_duration_sec,
        date_diff('microsecond', callenddt, wrapenddt) AS wrap_time_sec
    FROM cdr_calls
)
SELECT measure, count(*) - count(micros) AS missing_rows, count(*) FILTER (micros < 0) AS negative_rows,
    count(*) FILTER (micros >= 0) AS valid_rows, min(micros) FILTER (micros < 0) / 1e6 AS worst_seconds
FROM lengths UNPIVOT INCLUDE NULLS (micros FOR measure IN (COLUMNS(*)))
GROUP BY measure
