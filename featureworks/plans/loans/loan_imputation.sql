WITH clean AS (
    SELECT loan_id, employment_type, nullif(bureau_score, -1) AS bureau_score,
        if(isfinite(ltv), ltv, NULL) AS ltv,
        if(isfinite(existing_emi), existing_emi, NULL) AS existing_emi,
        if(isfinite(emi), emi, NULL) AS emi,
        if(isfinite(disbursed_amount), disbursed_amount, NULL) AS disbursed_amount,
        if(isfinite(monthly_income), monthly_income, NULL) AS monthly_income
    FROM loans
)
SELECT loan_id,
    coalesce(ltv, (SELECT median(ltv) FROM clean)) AS ltv,
    coalesce(bureau_score, (SELECT avg(bureau_score) FROM clean)) AS bureau_score,
    coalesce(employment_type, (
        SELECT employment_type FROM clean WHERE employment_type IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS employment_type,
    coalesce(existing_emi, 0) AS existing_emi,
    (existing_emi IS NULL)::INT AS existing_emi_missing,
    coalesce(emi, disbursed_amount * (
        SELECT sum(emi * disbursed_amount) / nullif(sum(disbursed_amount ** 2), 0)
        FROM clean WHERE emi IS NOT NULL
    )) AS emi,
    coalesce(
        if(monthly_income > 250000, (SELECT median(monthly_income) FROM clean WHERE monthly_income < 250000), NULL),
        monthly_income
    ) AS monthly_income
FROM clean
