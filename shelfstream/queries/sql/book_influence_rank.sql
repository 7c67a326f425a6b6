WITH RECURSIVE steps AS (
    SELECT isbn, lead(isbn) OVER (PARTITION BY login ORDER BY seq) AS target FROM reader_loans
), links AS MATERIALIZED (
    SELECT isbn, target, count(*) / sum(count(*)) OVER (PARTITION BY isbn) AS share
    FROM steps
    WHERE isbn <> target
    GROUP BY isbn, target
), scores AS (
    SELECT 0 AS iteration, isbn, 1 / count(*) OVER () AS score FROM steps GROUP BY isbn
    UNION ALL
    SELECT iteration + 1, isbn,
           (0.15 + 0.85 * sum(IF(isbn IN (SELECT isbn FROM links), 0, score)) OVER ()) / count(*) OVER ()
               + 0.85 * coalesce(inflow, 0)
    FROM scores
    LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN links USING (isbn) GROUP BY target
    ) ON target = isbn
    WHERE iteration < 20
)
SELECT isbn, score FROM scores WHERE iteration = 20
