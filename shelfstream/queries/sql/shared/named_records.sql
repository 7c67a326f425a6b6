WITH places AS (
    SELECT file_name, name, max(place) AS place
    FROM csv_lines, unnest(fields) WITH ORDINALITY AS header(name, place)
    WHERE line_no = 1
    GROUP BY ALL
), headers AS (
    SELECT file_name, map(list(name), list(place)) AS place FROM places GROUP BY file_name
)
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_seq, file_name,
       coalesce(fields[place['isbn']], '') AS isbn,
       coalesce(fields[place['titre']], '') AS titre,
       coalesce(fields[place['auteur']], '') AS auteur,
       coalesce(fields[place['categorie']], '') AS categorie,
       coalesce(fields[place['date_publication']], '') AS date_publication,
       coalesce(fields[place['nb_exemplaires']], '') AS nb_exemplaires,
       coalesce(fields[place['bibliotheque']], '') AS bibliotheque
FROM csv_lines LEFT JOIN headers USING (file_name)
WHERE line_no <> 1
