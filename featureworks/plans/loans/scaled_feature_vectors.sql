WITH cells AS (
    SELECT loan_id, if(loan_default IN (0, 1), loan_default, NULL) AS target, unnest(range(6)) AS place,
        unnest([
            if(isfinite(v), v, NULL)
            FOR v IN [disbursed_amount, asset_cost, ltv, bureau_score, current_balance, monthly_income]
        ]) AS x
    FROM loans
), fitted AS (
    SELECT place, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS lo, max(x) AS hi
    FROM cells WHERE target IS NOT NULL GROUP BY place
)
SELECT loan_id, target,
    list(if(lo = hi, x - x, (x - mean) / deviation) ORDER BY place) AS standard_scaled,
    list((x - lo) / nullif(hi - lo, 0) ORDER BY place) AS min_max_scaled
FROM cells LEFT JOIN fitted USING (place) GROUP BY loan_id, target
