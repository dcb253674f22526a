WITH delays AS (
    SELECT callstartdt::DATE AS data, greatest(callinsertdt::DATE - data, 0)::INTEGER AS days_late,
        cume_dist() OVER (PARTITION BY data ORDER BY days_late) AS complete_share
    FROM cdr_calls WHERE callstartdt IS NOT NULL AND callinsertdt IS NOT NULL
)
SELECT data, days_late, count(*) AS row_count, complete_share FROM delays GROUP BY ALL
