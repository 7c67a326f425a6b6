SELECT *, @trim(isbn) AS isbn_key, count(*) OVER (PARTITION BY isbn_key) AS n_same
FROM catalogue
QUALIFY n_same > 1
