-- The stock around each movement, found one movement at a time.
WITH RECURSIVE steps AS (
    SELECT isbn, 0::BIGINT AS turn, stock_actuel AS stock_before, stock_actuel AS stock FROM start_stock
    UNION ALL
    SELECT m.isbn, m.turn, stock, IF(action = 'pret', greatest(stock - q, 0), stock + delta)
    FROM steps s JOIN moves m ON m.isbn = s.isbn AND m.turn = s.turn + 1
)
SELECT * FROM moves JOIN steps USING (isbn, turn)
