SELECT l.seq AS loan_seq, r.seq AS return_seq, l.login, l.isbn, count(*) AS copies,
       (r.logged_at::DATE - l.logged_at::DATE)::INTEGER AS days_kept
FROM (SELECT seq, unnest(closed) AS loan FROM copy_queues) c
JOIN movements l ON l.seq = c.loan
JOIN movements r ON r.seq = c.seq
GROUP BY ALL
