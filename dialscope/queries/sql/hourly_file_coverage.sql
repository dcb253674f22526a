WITH files AS (
    SELECT *, try_strptime(substring(file_name, 5, 11), '%Y%m%d_%H') AS hour_start,
        (SELECT count(*) FROM cdr_lines l WHERE l.file_name = f.file_name) AS lines
    FROM cdr_files f
    WHERE regexp_full_match(file_name, 'cdr_\d{8}_(0[89]|1\d|2[0-3]).*\.csv') AND hour_start IS NOT NULL
),
hours AS (
    SELECT unnest(range(min(hour_start)::DATE, max(hour_start)::DATE + 1, INTERVAL 1 HOUR)) AS hour_start FROM files
)
SELECT hour_start::DATE AS data, hour(hour_start)::INTEGER AS hora,
    count(file_name) AS file_count, coalesce(sum(lines), 0)::BIGINT AS line_count, min(arrived_at) AS first_arrival,
    CASE WHEN file_count = 0 THEN 'MISSING' WHEN line_count = 0 THEN 'EMPTY'
        WHEN first_arrival > hour_start + INTERVAL 2 HOUR THEN 'LATE' ELSE 'OK' END AS coverage
FROM hours LEFT JOIN files USING (hour_start)
WHERE hour(hour_start) >= 8
GROUP BY hour_start
