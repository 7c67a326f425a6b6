WITH readers AS (
    SELECT login, isbn, count(*) OVER (PARTITION BY isbn) AS n FROM reader_loans GROUP BY login, isbn
)
SELECT a.isbn, (row_number() OVER (PARTITION BY a.isbn ORDER BY count(*) DESC, b.isbn))::INTEGER AS rank_no,
       b.isbn AS other_isbn, count(*) AS n_common, count(*) / sqrt(a.n * b.n) AS cosine
FROM readers a JOIN readers b ON a.login = b.login AND a.isbn <> b.isbn
GROUP BY a.isbn, b.isbn, a.n, b.n
HAVING count(*) >= 2
QUALIFY rank_no <= 10
