WITH reported AS (
    SELECT DISTINCT segment, branch_id, application_date AS d FROM daily_cases WHERE branch_id IS NOT NULL
), phased AS (
    SELECT *, [
        (isodow(d) - 1) / 7, (day(d) - 1) / day(last_day(d)), (month(d) - 1) / 12,
        (dayofyear(d) - 1) / dayofyear(make_date(year(d), 12, 31))
    ] AS phases
    FROM reported
)
SELECT segment, branch_id, d AS application_date,
    [year(d), month(d), week(d), day(d), isodow(d) - 1, dayofyear(d)]::INT[] AS parts,
    [
        day(d) = 1, d = last_day(d), day(d) = 1 AND month(d) % 3 = 1, d = last_day(d) AND month(d) % 3 = 0,
        dayofyear(d) = 1, month(d) = 12 AND day(d) = 31
    ]::INT[] AS boundaries,
    epoch(d)::BIGINT AS elapsed,
    flatten([[round(sin(2 * pi() * p), 9), round(cos(2 * pi() * p), 9)] FOR p IN phases]) AS cycles,
    [
        strftime(d, '%m-%d') IN ('01-26', '08-15', '10-02'),
        d IN ('2017-09-30', '2018-10-19', '2019-10-08'),
        d IN ('2017-08-25', '2018-09-13', '2019-09-02'),
        d BETWEEN '2017-09-21' AND '2017-09-30' OR d BETWEEN '2018-10-09' AND '2018-10-18'
            OR d BETWEEN '2019-09-29' AND '2019-10-08'
    ]::INT[] AS holidays
FROM phased
