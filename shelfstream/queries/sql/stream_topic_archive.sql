SELECT logged_at::DATE AS log_date, count(isbn) AS n_archived, count(*) - count(isbn) AS n_set_aside,
       count(DISTINCT isbn) AS n_isbns, min(seq) AS first_seq, max(seq) AS last_seq
FROM json_events
WHERE origin = 'topic'
GROUP BY log_date
