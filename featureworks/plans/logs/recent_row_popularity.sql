WITH numbered AS (
    SELECT product, count(*) OVER () AS n, row_number() OVER (
        ORDER BY date_time, user_id NULLS FIRST, product NULLS FIRST, user_action NULLS FIRST
    ) - 1 AS row_no
    FROM user_logs
)
SELECT row_number() OVER (ORDER BY count(*) DESC, product)::INT AS place,
    product, count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM numbered WHERE row_no >= 4 * n // 5 AND product IS NOT NULL
GROUP BY product ORDER BY place LIMIT 4
