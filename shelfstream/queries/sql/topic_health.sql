WITH deliveries AS (
    SELECT seq, msg_key, count(*) AS times FROM topic_messages GROUP BY ALL
)
SELECT logged_at::DATE AS log_date, count(*) AS n_messages, sum(times - 1)::BIGINT AS n_redelivered,
       count(*) FILTER (isbn IS NULL OR coalesce(action, '') NOT IN ('pret', 'retour')) AS n_dead_letters,
       count(isbn) FILTER (isbn IS DISTINCT FROM msg_key) AS n_wrong_key,
       count(*) FILTER (logged_at > event_ts + INTERVAL 1 HOUR) AS n_late
FROM json_events JOIN deliveries USING (seq)
WHERE origin = 'topic'
GROUP BY log_date
