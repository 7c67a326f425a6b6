SELECT s.seq AS start_seq, s.isbn, s.logged_at AS started_at, e.seq AS end_seq, e.logged_at AS ended_at,
       (SELECT count(*) FROM moves m
        WHERE m.isbn = s.isbn AND m.action = 'pret' AND m.seq > s.seq AND coalesce(m.seq < e.seq, TRUE)
       ) AS n_loans_during
FROM (SELECT * FROM ledger WHERE stock_before > 0 AND stock = 0) s
ASOF LEFT JOIN (SELECT * FROM ledger WHERE stock > 0) e ON e.isbn = s.isbn AND s.seq < e.seq
