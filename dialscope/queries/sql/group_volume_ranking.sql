WITH days AS (
    SELECT data, resourcegroupdesc, count(*) AS calls FROM {{enrich_calls}} WHERE data IS NOT NULL GROUP BY ALL
)
SELECT data, own.resourcegroupdesc, own.calls,
    (1 + count(*) FILTER (other.calls > own.calls))::INTEGER AS volume_rank,
    own.calls / sum(other.calls) AS volume_share,
    sum(other.calls) FILTER (other.calls >= own.calls) / sum(other.calls) AS cumulative_share
FROM days own JOIN days other USING (data)
GROUP BY data, own.resourcegroupdesc, own.calls
