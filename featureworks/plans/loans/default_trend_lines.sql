WITH parsed AS (
    SELECT *,
        try_strptime(regexp_extract(date_of_birth, '^\d\d-\d\d-\d\d$'), '%d-%m-%y') AS born,
        try_strptime(regexp_extract(disbursal_date, '^\d\d-\d\d-\d\d$'), '%d-%m-%y') AS disbursed,
        floor(date_diff('day', if(year(born) > 2000, born - INTERVAL 100 YEAR, born), disbursed) / 365.2425) AS age
    FROM loans WHERE loan_default IN (0, 1)
), points AS (
    SELECT column_name, loan_default,
        if(isfinite(val), age, NULL) AS x, if(isfinite(val) AND age IS NOT NULL, val, NULL) AS y
    FROM parsed UNPIVOT INCLUDE NULLS (val FOR column_name IN (
        disbursed_amount, asset_cost, ltv, bureau_score, accounts, active_accounts, overdue_accounts,
        current_balance, sanctioned_amount, drawn_amount, inquiries, monthly_income, emi, existing_emi
    ))
)
SELECT column_name, loan_default, count(x) AS n,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r2
FROM points GROUP BY column_name, loan_default
