WITH cells AS (
    SELECT train, column_name, val
    FROM (SELECT loan_default IS NOT NULL AS train, COLUMNS(*)::TEXT FROM loans)
    UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (train))))
), fields AS (
    SELECT column_name, column_type, unnest(['train', 'test', 'all']) AS split FROM (DESCRIBE loans)
), typed AS (
    SELECT f.column_name, column_type, split, train,
        if(column_type = 'DOUBLE', nullif(if(val = '-0.0', '0.0', replace(val, '-nan', 'nan')), 'nan'), val) AS known
    FROM fields f
    LEFT JOIN cells c ON f.column_name = c.column_name AND split IN ('all', if(train, 'train', 'test'))
), counts AS (
    SELECT column_name, column_type, split, count(train) AS n_rows,
        count(train) - count(known) AS n_missing, count(DISTINCT known) AS n_distinct
    FROM typed GROUP BY ALL
)
SELECT column_name, split, n_rows, n_missing, n_distinct,
    sum(n_missing) OVER (PARTITION BY split)::BIGINT AS total_missing,
    if(column_type = 'DOUBLE' OR (column_type <> 'VARCHAR' AND n_distinct > 100), 'continuous', 'categorical')
        AS column_role
FROM counts
