SELECT request_id, isbn, status, IF(status = 'accepted', 'pret', NULL) AS action,
       IF(status = 'accepted', coalesce(login, 'user1'), NULL) AS login,
       IF(status = 'accepted', 1, NULL) AS quantite, IF(status = 'accepted', received_at, NULL) AS event_ts
FROM judged_requests
WHERE route = 'emprunter'
