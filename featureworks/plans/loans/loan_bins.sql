WITH clean AS (
    SELECT loan_id, bureau_score::DOUBLE AS score,
        if(isfinite(disbursed_amount), disbursed_amount, NULL) AS amount,
        if(isfinite(monthly_income), monthly_income, NULL) AS income,
        if(isfinite(current_balance), current_balance, NULL) AS balance
    FROM loans
), ranges AS (
    SELECT *, min(amount) OVER () AS amount_min, max(amount) OVER () AS amount_max,
        min(score) OVER () AS score_min, max(score) OVER () AS score_max,
        (SELECT list_distinct(quantile_cont(income, [0, 0.25, 0.5, 0.75])) FROM clean) AS income_edges,
        (SELECT list_distinct(quantile_cont(balance, [0, 0.25, 0.5, 0.75])) FROM clean) AS balance_edges
    FROM clean
), edges AS (
    SELECT *,
        [amount_min + (amount_max - amount_min) * i / 4 FOR i IN range(1, 4)] AS amount_edges,
        [score_min + (score_max - score_min) * i / 7 FOR i IN range(1, 7)] AS score_edges
    FROM ranges
), binned AS (
    SELECT *, if(amount IS NULL, NULL, len([e FOR e IN amount_edges IF e < amount]))::INT AS amount_bin
    FROM edges
)
SELECT loan_id, amount_bin,
    ([amount_min] || amount_edges)[amount_bin + 1] AS amount_lo,
    (amount_edges || [amount_max])[amount_bin + 1] AS amount_hi,
    if(score IS NULL, NULL, len([e FOR e IN score_edges IF e < score]))::INT AS score_bin,
    if(income IS NULL, NULL, greatest(len([e FOR e IN income_edges IF e < income]) - 1, 0))::INT
        AS income_quartile,
    if(balance IS NULL, NULL, greatest(len([e FOR e IN balance_edges IF e < balance]) - 1, 0))::INT
        AS balance_quartile
FROM binned
