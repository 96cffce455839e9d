WITH pincodes AS (
    SELECT pincode_id,
        count(*) / (SELECT count(*) FROM loans) AS pincode_frequency,
        count(*) / max(count(*)) OVER () AS pincode_count,
        row_number() OVER (ORDER BY count(*) DESC, pincode_id) - 1 AS pincode_rank
    FROM loans WHERE pincode_id IS NOT NULL GROUP BY pincode_id
), employees AS (
    SELECT employee_id,
        count(*) / (SELECT count(*) FROM loans) AS employee_frequency,
        count(*) / max(count(*)) OVER () AS employee_count,
        row_number() OVER (ORDER BY count(*) DESC, employee_id) - 1 AS employee_rank
    FROM loans WHERE employee_id IS NOT NULL GROUP BY employee_id
)
SELECT loan_id, pincode_frequency, pincode_count, pincode_rank,
    employee_frequency, employee_count, employee_rank,
    count(*) OVER (PARTITION BY branch_id, employee_id) / count(*) OVER () AS branch_employee_frequency,
    count(*) OVER (PARTITION BY supplier_id, employee_id) / count(*) OVER () AS supplier_employee_frequency
FROM loans LEFT JOIN pincodes USING (pincode_id) LEFT JOIN employees USING (employee_id)
