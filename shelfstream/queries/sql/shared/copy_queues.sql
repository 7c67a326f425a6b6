-- After each movement, the loan of every copy that the reader still holds and of every copy just closed.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT login, isbn, seq, action, q, row_number() OVER (PARTITION BY login, isbn ORDER BY seq) AS turn
    FROM reader_moves
), queues AS (
    SELECT DISTINCT login, isbn, 0::BIGINT AS turn, NULL::BIGINT AS seq,
           []::BIGINT[] AS held, []::BIGINT[] AS closed
    FROM turns
    UNION ALL
    SELECT t.login, t.isbn, t.turn, t.seq,
           IF(action = 'pret', held || repeat([t.seq], q), held[q + 1:]), IF(action = 'pret', [], held[:q])
    FROM queues s JOIN turns t ON t.login = s.login AND t.isbn = s.isbn AND t.turn = s.turn + 1
)
SELECT * FROM queues
