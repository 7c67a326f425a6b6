WITH findings AS (
    SELECT *,
           list_filter(['isbn', 'action', 'login'], lambda name: NOT json_exists(doc, name)) AS missing,
           list_filter(
               ['isbn', 'action', 'login'],
               lambda name: (doc -> name)::VARCHAR IN ('null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}')
           ) AS blank
    FROM json_events
    WHERE origin = 'client'
)
SELECT *,
       CASE WHEN doc IS NULL THEN 'malformed'
            WHEN len(json_keys(doc)) = 0 THEN 'no_data'
            WHEN len(missing) > 0 THEN 'missing_fields'
            WHEN len(blank) > 0 THEN 'empty_fields'
            WHEN isbn IS NULL THEN 'bad_isbn'
            ELSE 'accepted' END AS status,
       CASE status WHEN 'missing_fields' THEN array_to_string(missing, ', ')
                   WHEN 'empty_fields' THEN array_to_string(blank, ', ') END AS fields
FROM findings
