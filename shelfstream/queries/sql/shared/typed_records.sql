WITH by_position AS (
    SELECT fields, fields[5] AS published, fields[6] AS copies FROM csv_lines WHERE line_no <> 1
)
SELECT nullif(fields[1], '') AS isbn, nullif(fields[2], '') AS titre, nullif(fields[3], '') AS auteur,
       nullif(fields[4], '') AS categorie, @date(published) AS date_publication,
       @int(copies) AS nb_exemplaires, nullif(fields[7], '') AS bibliotheque
FROM by_position
