WITH weeks AS (
    SELECT event_ts::DATE - back::INTEGER AS window_start, isbn, count(*) AS n_loans
    FROM moves, range(7) AS days(back)
    WHERE action = 'pret' AND event_ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY n_loans DESC, isbn))::INTEGER AS rank_no,
       isbn, n_loans
FROM weeks
QUALIFY rank_no <= 10
