SELECT *
FROM movements
QUALIFY event_ts IS NULL OR seq = min(seq) OVER (PARTITION BY isbn, action, login, quantite, event_ts)
