WITH listed AS (
    SELECT DISTINCT carteira, regexp_replace(telefone, '[^0-9]', '', 'g') AS digits FROM mailing_rows WHERE digits <> ''
)
SELECT carteira, count(DISTINCT digits) AS numbers,
    count(DISTINCT digits) FILTER (dialednum IS NOT NULL) AS dialed,
    count(DISTINCT digits) FILTER (answerdt IS NOT NULL) AS reached,
    count(dialednum) AS call_rows, reached / numbers AS reach_rate
FROM listed LEFT JOIN cdr_calls ON digits = regexp_replace(dialednum, '[^0-9]', '', 'g')
GROUP BY carteira
