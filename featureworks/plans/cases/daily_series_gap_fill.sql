WITH known AS (
    SELECT segment, branch_id, application_date AS ds, sum(case_count) AS y
    FROM daily_cases WHERE branch_id IS NOT NULL AND isfinite(case_count) GROUP BY ALL
), calendar AS (
    SELECT segment, branch_id,
        unnest(generate_series(min(ds), max(ds) + if(segment = 1, 87, 93), INTERVAL 1 DAY))::DATE AS ds
    FROM known GROUP BY segment, branch_id
)
SELECT c.segment, c.branch_id, c.ds,
    CASE WHEN a.ds = c.ds THEN 'known' WHEN b.ds IS NULL THEN 'future' ELSE 'gap' END AS kind,
    if(a.ds = c.ds, a.y, a.y + (b.y - a.y) * (c.ds - a.ds) / (b.ds - a.ds)) AS y
FROM calendar c
ASOF LEFT JOIN known a ON c.segment = a.segment AND c.branch_id = a.branch_id AND c.ds >= a.ds
ASOF LEFT JOIN known b ON c.segment = b.segment AND c.branch_id = b.branch_id AND c.ds <= b.ds
