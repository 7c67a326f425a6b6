SELECT seq, isbn, action, login, q AS quantite,
       CASE action WHEN 'pret' THEN -q WHEN 'retour' THEN q ELSE 0 END AS delta, event_ts
FROM topic_events
