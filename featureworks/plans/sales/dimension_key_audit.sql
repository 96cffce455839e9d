WITH uses AS (
    SELECT 'part' AS dimension, l_partkey AS id FROM lineitem
    UNION ALL SELECT 'supplier', l_suppkey FROM lineitem
    UNION ALL SELECT 'orders', l_orderkey FROM lineitem
    UNION ALL SELECT 'customer', o_custkey FROM orders
), entries AS (
    SELECT 'part' AS dimension, p_partkey AS id FROM part
    UNION ALL SELECT 'supplier', s_suppkey FROM supplier
    UNION ALL SELECT 'orders', o_orderkey FROM orders
    UNION ALL SELECT 'customer', c_custkey FROM customer
), known AS (
    SELECT dimension, id, count(*) AS copies FROM entries GROUP BY ALL
)
SELECT listed.dimension, count(uses.dimension) AS n_rows,
    count(uses.dimension) - count(uses.id) AS null_keys,
    count(uses.id) - count(known.id) AS unknown_keys,
    (SELECT count(*) FROM known WHERE known.dimension = listed.dimension AND copies > 1) AS repeated_keys
FROM unnest(['part', 'supplier', 'orders', 'customer']) AS listed(dimension)
LEFT JOIN uses ON uses.dimension = listed.dimension
LEFT JOIN known ON known.dimension = uses.dimension AND known.id = uses.id
GROUP BY listed.dimension
