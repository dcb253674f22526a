-- Every way to read the column `text` of the relation `texts`.
SELECT *, CASE WHEN is_whole THEN coalesce(
        TRY_CAST(regexp_extract(text, '^ *([+-]?\d+)(\.0*)? *$', 1) AS BIGINT),
        CASE WHEN regexp_matches(text, '[eE]|^[ +-]*\.') THEN TRY_CAST(as_double AS BIGINT) END
    ) END AS as_integer
FROM (
    SELECT *,
        regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
        CASE WHEN is_number THEN TRY_CAST(trim(text) AS DOUBLE) END AS as_double,
        is_number AND CASE WHEN regexp_matches(text, '[eE]') THEN as_double = floor(as_double)
            ELSE NOT regexp_matches(text, '\.\d*[1-9]') END AS is_whole,
        CASE WHEN regexp_full_match(text, ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)? *')
            AND trim(text) NOT LIKE '0000%' THEN TRY_CAST(trim(text) AS TIMESTAMP) END AS as_time,
        CASE WHEN regexp_full_match(text, ' *\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d *')
            AND text NOT LIKE '%/0000 %' THEN try_strptime(trim(text), '%d/%m/%Y %H:%M:%S') END AS as_day_first
    FROM texts
)
