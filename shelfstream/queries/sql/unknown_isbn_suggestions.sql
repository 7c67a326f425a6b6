WITH known AS (
    SELECT isbn, @compact(isbn) AS code FROM books WHERE isbn <> ''
), typed AS (
    SELECT isbn, count(*) AS n_movements, @compact(isbn) AS code
    FROM moves ANTI JOIN known USING (isbn)
    GROUP BY isbn
), nearest AS (
    SELECT t.isbn, k.isbn AS candidate, damerau_levenshtein(t.code, k.code)::INTEGER AS distance
    FROM typed t JOIN known k ON damerau_levenshtein(t.code, k.code) <= 1
    QUALIFY distance = min(distance) OVER (PARTITION BY t.isbn)
)
SELECT isbn, n_movements, distance, count(candidate) AS n_candidates, min(candidate) AS suggestion
FROM typed LEFT JOIN nearest USING (isbn)
GROUP BY ALL
