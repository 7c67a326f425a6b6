WITH contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY login, logged_at::DATE) AS basket, isbn FROM reader_loans
), items AS (
    SELECT *, max(basket) OVER () AS total, count(*) OVER (PARTITION BY isbn) / max(basket) OVER () AS share
    FROM contents
)
SELECT a.isbn AS isbn_a, b.isbn AS isbn_b, NULL AS isbn_c, count(*) AS n_baskets,
       count(*) / min(a.total * a.share * b.share) AS lift
FROM items a JOIN items b ON b.basket = a.basket AND b.isbn > a.isbn
GROUP BY a.isbn, b.isbn
HAVING count(*) >= 3
UNION ALL
SELECT a.isbn, b.isbn, c.isbn, count(*), count(*) / min(a.total * a.share * b.share * c.share)
FROM items a
JOIN items b ON b.basket = a.basket AND b.isbn > a.isbn
JOIN items c ON c.basket = a.basket AND c.isbn > b.isbn
GROUP BY a.isbn, b.isbn, c.isbn
HAVING count(*) >= 3
