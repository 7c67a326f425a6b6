WITH cells AS (
    SELECT * FROM trimmed_holdings UNPIVOT (cell FOR field IN (titre, auteur, categorie, date_publication))
), spellings AS (
    SELECT isbn, field, cell, count(*) AS n, min(row_seq) AS first_seq
    FROM cells
    WHERE isbn <> '' AND cell <> ''
    GROUP BY ALL
)
SELECT isbn, field, count(*) AS n_values, first(cell ORDER BY first_seq) AS first_value,
       first(cell ORDER BY n DESC, first_seq) AS commonest_value, max(n) AS n_commonest
FROM spellings
GROUP BY isbn, field
HAVING count(*) > 1
