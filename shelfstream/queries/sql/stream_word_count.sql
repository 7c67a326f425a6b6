SELECT lang, word, count(*) AS count
FROM (SELECT lang, unnest(@words(text)) AS word FROM documents)
GROUP BY lang, word
