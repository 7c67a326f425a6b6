-- The topic's messages and the submissions, read as JSON. `doc` is null unless the text is an object.
WITH texts AS (
    SELECT DISTINCT 'topic' AS origin, seq, msg_value AS raw, logged_at FROM topic_messages
    UNION ALL
    SELECT 'client', submission_id, body, received_at FROM submissions
), docs AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(raw) THEN IF(json_type(raw) = 'OBJECT', raw::JSON, NULL) END AS doc
    FROM texts
), members AS (
    SELECT *, json_type(doc, 'quantite') AS kind, doc ->> 'quantite' AS given, @trim(given) AS bare,
           regexp_extract(doc ->> 'timestamp', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?$') AS stamp
    FROM docs
)
SELECT origin, seq, raw, logged_at, doc,
       IF(json_type(doc, 'isbn') = 'VARCHAR', doc ->> 'isbn', NULL) AS isbn,
       IF(json_type(doc, 'action') = 'VARCHAR', doc ->> 'action', NULL) AS action,
       IF(json_type(doc, 'login') = 'VARCHAR', doc ->> 'login', NULL) AS login,
       IF(stamp >= '0001', TRY_CAST(stamp AS TIMESTAMP), NULL) AS event_ts,
       greatest(1, IF(kind = 'DOUBLE', TRY_CAST(trunc(TRY_CAST(given AS DOUBLE)) AS BIGINT), @bigint(bare))) AS q
FROM members
