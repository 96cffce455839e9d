WITH known AS (
    SELECT segment, branch_id, application_date AS ds, sum(case_count) AS y
    FROM daily_cases WHERE branch_id IS NOT NULL AND isfinite(case_count) GROUP BY ALL
), ahead AS (
    SELECT segment, branch_id, max(ds) AS last_day, sum(y) AS known_sum, count(*) AS known_days,
        unnest(range(1, 88))::INT AS day_no
    FROM known GROUP BY segment, branch_id
), means AS (
    SELECT segment, branch_id, isodow(ds) AS weekday, avg(y) AS mean FROM known GROUP BY ALL
), base AS (
    SELECT *, coalesce(mean, known_sum / known_days) AS base_value
    FROM (SELECT *, last_day + day_no AS ds, isodow(last_day + day_no) AS weekday FROM ahead)
    LEFT JOIN means USING (segment, branch_id, weekday)
), month_ends AS (
    SELECT *, if(
        day_no IN (26, 57, 87),
        if(day_no = 87, 1.5, 1.3) * avg(base_value) OVER (PARTITION BY segment, branch_id, (day_no - 1) // 30),
        base_value
    ) AS raised
    FROM base
)
SELECT segment, branch_id, day_no, ds, base_value,
    if(
        day_no = 86,
        1.3 * (known_sum + sum(raised) OVER (PARTITION BY segment, branch_id)) / (known_days + 87),
        raised
    ) * if(weekday = 5, 1.1, 1) * if(day(ds) IN (4, 5), 1.1, 1) AS adjusted
FROM month_ends
