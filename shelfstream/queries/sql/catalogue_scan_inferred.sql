WITH cells AS (
    SELECT h.file_name, place, name, r.line_no, r.fields[place] AS field, @trim(field) AS cell
    FROM csv_lines h
    CROSS JOIN unnest(h.fields) WITH ORDINALITY AS header(name, place)
    LEFT JOIN csv_lines r ON r.file_name = h.file_name AND r.line_no <> 1
    WHERE h.line_no = 1
)
SELECT file_name, place::INTEGER AS column_no, name AS column_name,
       CASE WHEN bool_and(@bigint(cell) IS NOT NULL) FILTER (cell <> '') THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?')) FILTER (cell <> '') THEN 'double'
            WHEN bool_and(@date(cell) IS NOT NULL) FILTER (cell <> '') THEN 'date'
            ELSE 'string' END AS inferred_type,
       count(line_no) FILTER (cell <> '') AS n_values, count(line_no) FILTER (cell = '') AS n_missing
FROM cells
GROUP BY ALL
