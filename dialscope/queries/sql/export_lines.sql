-- Each line of a .csv file with its unquoted fields, and the reason it is dropped, if it is.
WITH decoded AS (
    SELECT *, try(decode(line_bytes)) AS text FROM cdr_lines WHERE file_name LIKE '%.csv'
),
unmarked AS (
    SELECT *, bool_or(text IS NULL) OVER file AS unreadable,
        CASE WHEN line_id = min(line_id) OVER file THEN regexp_replace(text, '^\x{FEFF}', '') ELSE text END AS line
    FROM decoded
    WINDOW file AS (PARTITION BY file_name)
),
split AS (
    SELECT *, {{null_words}} AS null_words, list_transform(
        regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS fields
    FROM unmarked
)
SELECT line_id, file_name, line_bytes, fields,
    CASE WHEN unreadable THEN 'UNREADABLE_FILE'
        WHEN len(fields) > 13 THEN 'TOO_MANY_FIELDS'
        WHEN list_has_all(null_words, fields) THEN 'EMPTY_RECORD'
        WHEN list_contains(null_words, fields[1]) THEN 'NO_START' END AS reason
FROM split
