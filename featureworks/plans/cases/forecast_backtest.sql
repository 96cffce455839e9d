WITH known AS (
    SELECT segment, branch_id, application_date AS ds, sum(case_count) AS y
    FROM daily_cases WHERE branch_id IS NOT NULL AND isfinite(case_count) GROUP BY ALL
), marked AS (
    SELECT *, isodow(ds) AS weekday,
        row_number() OVER (PARTITION BY segment, branch_id ORDER BY ds DESC) <= if(segment = 1, 87, 93) AS held
    FROM known
), means AS (
    SELECT segment, branch_id, weekday, avg(y) AS yhat FROM marked WHERE NOT held GROUP BY ALL
), scored AS (
    SELECT segment, y, y - yhat AS e FROM marked JOIN means USING (segment, branch_id, weekday) WHERE held
), segments AS (
    SELECT segment, count(*) AS n, avg(e) AS mean_residual, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
        if(min(y) < max(y), 1 - avg(e * e) / var_pop(y), NULL) AS r2,
        avg(e * e * pow(1.7, -if(y > 3000, (y - 3) / 5, ln(1 + exp((y - 3) / 5))))) AS weighted_error,
        100 * avg(abs(e / nullif(y, 0))) AS mape,
        count(*) FILTER (y = 0) AS zero_actuals
    FROM scored GROUP BY segment
)
SELECT *, avg(mape) OVER () AS overall_mape FROM segments
