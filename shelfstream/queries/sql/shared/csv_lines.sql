-- Each line that is not empty, with its fields unquoted.
SELECT file_name, line_no,
       list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
           lambda f: IF(f ^@ '"', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f)
       ) AS fields
FROM catalogue_lines
WHERE line <> ''
