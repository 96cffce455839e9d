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
), found AS (
    SELECT x.column_name AS earlier_column, y.column_name AS later_column, count(*) AS n,
        if(min(x.val) < max(x.val) AND min(y.val) < max(y.val), abs(corr(x.val, y.val)), NULL) AS abs_corr
    FROM cells x JOIN cells y USING (id) GROUP BY 1, 2
), wanted AS (
    SELECT a.column_name AS earlier_column, b.column_name AS later_column
    FROM fields a JOIN fields b ON a.place < b.place
)
SELECT earlier_column, later_column, coalesce(n, 0) AS n, abs_corr,
    coalesce(max(abs_corr) OVER (PARTITION BY later_column) > 0.9, false) AS drop_later
FROM wanted LEFT JOIN found USING (earlier_column, later_column)
