WITH held AS (
    SELECT bibliotheque AS branch, isbn, count(*) OVER (PARTITION BY bibliotheque) AS n
    FROM clean_holdings
    WHERE isbn <> '' AND bibliotheque <> '' AND nb_exemplaires > 0
    GROUP BY bibliotheque, isbn
)
SELECT a.branch AS branch_a, b.branch AS branch_b, a.n AS n_a, b.n AS n_b, count(*) AS n_common,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM held a JOIN held b ON a.isbn = b.isbn AND a.branch < b.branch
GROUP BY a.branch, b.branch, a.n, b.n
