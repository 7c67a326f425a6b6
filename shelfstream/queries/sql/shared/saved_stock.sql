WITH readable AS MATERIALIZED (
    SELECT * FROM stock_files WHERE CASE WHEN json_valid(content) THEN json_type(content) = 'OBJECT' END
), entries AS (
    SELECT file_name, entry.key AS isbn, (entry.value -> 'stock_initial')::VARCHAR AS owned,
           (entry.value -> 'stock_actuel')::VARCHAR AS on_shelf
    FROM readable, json_each(content) AS entry
)
SELECT isbn, @bigint(owned) AS stock_initial, @bigint(on_shelf) AS stock_actuel, file_name
FROM entries
QUALIFY file_name = max(file_name) OVER (PARTITION BY isbn)
