SELECT coluna, label, count(*) AS calls,
    first(label) OVER spellings AS usual_label, first(count(*)) OVER spellings AS usual_calls
FROM {{enrich_calls}} UNPIVOT (label FOR coluna IN (resourcegroupdesc, disposition_desc))
GROUP BY coluna, label
WINDOW spellings AS (
    PARTITION BY coluna, upper(strip_accents(regexp_replace(label, '[^\t-\r\PC]', '', 'g'))) ORDER BY count(*) DESC, label
)
QUALIFY label <> usual_label
