WITH trimmed AS (
    SELECT row_seq, file_name, @trim(isbn) AS isbn, @trim(titre) AS titre, @trim(auteur) AS auteur,
           @trim(categorie) AS categorie, @trim(date_publication) AS date_publication,
           @trim(nb_exemplaires) AS copies, @trim(bibliotheque) AS bibliotheque
    FROM named_records
)
SELECT *, @int(copies) AS nb_exemplaires FROM trimmed WHERE @int(copies) IS NOT NULL
