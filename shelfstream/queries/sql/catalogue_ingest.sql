SELECT file_name, count(*) AS n_lines,
       (SELECT count(*) FROM named_records r WHERE r.file_name = l.file_name) AS n_landed,
       (SELECT count(DISTINCT nullif(isbn, '')) FROM named_records r WHERE r.file_name = l.file_name) AS n_isbns,
       file_name IN (
           SELECT file_name FROM csv_lines
           WHERE line_no = 1 AND fields @> [
               'isbn', 'titre', 'auteur', 'categorie', 'date_publication', 'nb_exemplaires', 'bibliotheque'
           ]
       ) AS header_ok
FROM catalogue_lines l
GROUP BY file_name
