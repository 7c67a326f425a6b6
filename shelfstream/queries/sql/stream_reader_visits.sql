WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY login ORDER BY event_ts, seq) AS gap
    FROM reader_moves
    WHERE event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY login ORDER BY event_ts, seq) AS visit
    FROM gaps
)
SELECT login, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
       count(*) FILTER (action = 'pret') AS n_loans, count(*) FILTER (action = 'retour') AS n_returns
FROM numbered
GROUP BY login, visit
