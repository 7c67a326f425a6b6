WITH tails AS (
    SELECT *, sum(delta) OVER (PARTITION BY isbn ORDER BY seq DESC) - delta AS later FROM moves
)
SELECT isbn, count(*) AS n_movements, min(seq) AS first_seq, max(seq) AS last_seq, sum(delta)::BIGINT AS net,
       (max(later) FILTER (action = 'pret'))::BIGINT AS least_stock
FROM tails
GROUP BY isbn
