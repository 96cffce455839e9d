WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_suppkey AS agency, l_partkey AS sku,
        (100 * year(l_shipdate) + month(l_shipdate))::INT AS year_month,
        if(isfinite(l_quantity), l_quantity, NULL) AS volume
    FROM lineitem
)
SELECT lines.*, p_brand, p_size, s_nationkey, o_orderpriority, c_mktsegment,
    sum(volume) FILTER (year_month IS NOT NULL) OVER (PARTITION BY year_month) AS industry_volume,
    sum(volume) FILTER (year_month IS NOT NULL AND agency IS NOT NULL) OVER (PARTITION BY agency, year_month)
        AS agency_volume
FROM lines
LEFT JOIN part ON sku = p_partkey
LEFT JOIN supplier ON agency = s_suppkey
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
