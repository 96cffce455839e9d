WITH bought AS (
    SELECT o_custkey, l_partkey AS part, count(*) AS n, dense_rank() OVER (ORDER BY l_partkey) - 1 AS code,
        count(*) / sum(count(*)) OVER (PARTITION BY o_custkey) AS share
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE l_partkey IS NOT NULL AND o_custkey IS NOT NULL GROUP BY o_custkey, l_partkey
),
tags AS (
    SELECT part, dense_rank() OVER (ORDER BY tag) - 1 AS tag_code
    FROM (SELECT p_partkey AS part, unnest(string_split(p_name, ' ')) AS tag FROM part) WHERE tag <> ''
),
flags AS (
    SELECT o_custkey, list(DISTINCT tag_code ORDER BY tag_code) AS tag_codes
    FROM bought JOIN tags USING (part) GROUP BY o_custkey
),
shares AS (
    SELECT o_custkey, sum(n)::BIGINT AS purchases, list(code ORDER BY code) AS part_codes,
        list(share ORDER BY code) AS part_shares
    FROM bought GROUP BY o_custkey
)
SELECT shares.*, coalesce(tag_codes, []) AS tag_codes FROM shares LEFT JOIN flags USING (o_custkey)
