WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS size
    FROM (SELECT DISTINCT file_name, line_bytes FROM cdr_lines WHERE octet_length(line_bytes) > 0)
)
SELECT a.file_name AS file_a, b.file_name AS file_b, a.size AS lines_a, b.size AS lines_b,
    count(*) AS shared_lines, count(*) = greatest(a.size, b.size) AS same_content
FROM held a JOIN held b ON a.line_bytes = b.line_bytes AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.size, b.size
HAVING 2 * count(*) >= least(a.size, b.size)
