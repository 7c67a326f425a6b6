SELECT c.login, c.isbn, titre, len(held) AS copies_out, l.seq AS oldest_seq, l.logged_at AS out_since
FROM (SELECT login, isbn, arg_max(held, turn) AS held FROM copy_queues GROUP BY ALL) c
JOIN movements l ON l.seq = held[1]
LEFT JOIN books b ON b.isbn = c.isbn
