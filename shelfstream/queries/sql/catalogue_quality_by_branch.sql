SELECT bibliotheque, count(*) AS n_rows, count(*) FILTER (isbn = '') AS n_no_isbn,
       count(*) FILTER (titre = '') AS n_no_title, count(*) FILTER (auteur = '') AS n_no_author,
       count(*) FILTER (date_publication <> '' AND @date(date_publication) IS NULL) AS n_bad_dates,
       count(*) FILTER (@bigint(nb_exemplaires) IS NULL) AS n_bad_copies,
       count(*) - count(DISTINCT (isbn, titre, auteur, categorie, date_publication, nb_exemplaires)) AS n_repeats
FROM trimmed_holdings
GROUP BY bibliotheque
