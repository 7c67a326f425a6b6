SELECT word, count(*) AS count FROM (SELECT unnest(@words(line)) AS word FROM text_lines) GROUP BY word
