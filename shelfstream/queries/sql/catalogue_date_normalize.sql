WITH formats(place, name, shape, as_iso) AS (
    VALUES (1, 'yyyy-MM-dd', '^(\d{4})-(\d\d)-(\d\d)$', '\1-\2-\3'), (2, 'yyyy/MM/dd', '^(\d{4})/(\d\d)/(\d\d)$', '\1-\2-\3'),
           (3, 'MM/dd/yyyy', '^(\d\d)/(\d\d)/(\d{4})$', '\3-\1-\2'), (4, 'dd/MM/yyyy', '^(\d\d)/(\d\d)/(\d{4})$', '\3-\2-\1'),
           (5, 'yyyy-MM', '^(\d{4})-(\d\d)$', '\1-\2-01'), (6, 'yyyy', '^(\d{4})$', '\1-01-01')
), tried AS (
    SELECT row_seq, @trim(date_publication) AS date_text, place, name,
           IF(regexp_matches(date_text, shape), regexp_replace(date_text, shape, as_iso), '') AS iso, @date(iso) AS day
    FROM catalogue, formats
)
SELECT row_seq, date_text,
       CASE WHEN date_text = '' THEN 'blank' WHEN count(day) = 0 THEN 'unreadable'
            WHEN count(DISTINCT day) > 1 THEN 'ambiguous' ELSE 'readable' END AS status,
       arg_min(name, place) FILTER (day IS NOT NULL) AS matched_format,
       arg_min(day, place) FILTER (day IS NOT NULL) AS published_on
FROM tried
GROUP BY row_seq, date_text
