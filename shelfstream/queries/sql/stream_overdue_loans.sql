SELECT seq AS loan_seq, login, isbn, logged_at + INTERVAL 28 DAY AS due_at
FROM reader_loans l
WHERE due_at < (SELECT max(logged_at) FROM movements)
  AND NOT EXISTS (
      SELECT 1 FROM reader_moves r
      WHERE r.action = 'retour' AND r.login = l.login AND r.isbn = l.isbn
        AND r.seq > l.seq AND r.logged_at <= l.logged_at + INTERVAL 28 DAY
  )
