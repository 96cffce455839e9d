WITH fields AS (
    SELECT * FROM unnest([
        'disbursed_amount', 'asset_cost', 'ltv', 'bureau_score', 'accounts', 'active_accounts',
        'overdue_accounts', 'current_balance', 'sanctioned_amount', 'drawn_amount', 'inquiries',
        'monthly_income', 'emi', 'existing_emi'
    ]) WITH ORDINALITY AS listed(column_name, place)
), cells AS (
    SELECT id, column_name, val
    FROM (SELECT loan_id AS id, TRY_CAST(COLUMNS(*) AS DOUBLE) FROM loans)
    UNPIVOT (val FOR column_name IN (COLUMNS(* EXCLUDE (id))))
    WHERE isfinite(val)
)
SELECT column_name, count(val) AS n, avg(val) AS mean, stddev_samp(val) AS std, min(val) AS minimum,
    quantile_cont(val, 0.25) AS q25, quantile_cont(val, 0.5) AS q50, quantile_cont(val, 0.75) AS q75,
    max(val) AS maximum
FROM fields LEFT JOIN cells USING (column_name) GROUP BY column_name
