WITH spellings AS (
    SELECT isbn, count(row_seq) AS n_holdings, count(seq) AS n_movements, replace(@compact(isbn), 'x', 'X') AS code
    FROM (
        SELECT isbn, row_seq FROM catalogue
        UNION ALL BY NAME SELECT isbn, seq FROM movements
        UNION ALL BY NAME SELECT isbn FROM opening_stock
    )
    WHERE isbn IS NOT NULL
    GROUP BY isbn
), sums AS (
    SELECT *, '978' || code[:9] AS stem,
           list_sum([(ascii(code[i]) - 48) * (3 - i % 2 * 2) FOR i IN range(1, 14)]) AS sum13,
           list_sum([least(ascii(code[i]) - 48, 10) * (11 - i) FOR i IN range(1, 11)]) AS sum10,
           list_sum([(ascii(stem[i]) - 48) * (3 - i % 2 * 2) FOR i IN range(1, 13)]) AS stem_sum
    FROM spellings
)
SELECT isbn,
       CASE WHEN code SIMILAR TO '97[89][0-9]{10}' THEN IF(sum13 % 10 = 0, 'isbn13', 'bad_check_digit')
            WHEN code SIMILAR TO '[0-9]{9}[0-9X]' THEN IF(sum10 % 11 = 0, 'isbn10', 'bad_check_digit')
            ELSE 'bad_format' END AS status,
       CASE status WHEN 'isbn13' THEN code WHEN 'isbn10' THEN stem || (10 - stem_sum % 10) % 10 END AS canonical,
       n_holdings, n_movements
FROM sums
