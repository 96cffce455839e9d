WITH parsed AS (
    SELECT loan_id, employment_type,
        if(isfinite(monthly_income), monthly_income, NULL) AS monthly_income,
        if(isfinite(emi), emi, NULL) AS emi,
        try_strptime(regexp_extract(date_of_birth, '^\d\d-\d\d-\d\d$'), '%d-%m-%y') AS born,
        try_strptime(regexp_extract(disbursal_date, '^\d\d-\d\d-\d\d$'), '%d-%m-%y') AS disbursed
    FROM loans
), aged AS (
    SELECT *,
        floor(date_diff('day', if(year(born) > 2000, born - INTERVAL 100 YEAR, born), disbursed) / 365.2425)::INT AS age
    FROM parsed
), filled AS (
    SELECT loan_id,
        last_value(age IGNORE NULLS) OVER so_far AS age,
        last_value(monthly_income IGNORE NULLS) OVER so_far AS monthly_income,
        last_value(emi IGNORE NULLS) OVER so_far AS emi,
        last_value(employment_type IGNORE NULLS) OVER so_far AS employment_type,
        (age IS NULL)::INT + (monthly_income IS NULL)::INT + (emi IS NULL)::INT
            + (employment_type IS NULL)::INT AS carried
    FROM aged WINDOW so_far AS (ORDER BY loan_id)
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
