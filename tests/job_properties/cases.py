import numpy as np

from tests.job_properties.outcome import Outcome

_KNOWN_CASES_SQL = """(
    SELECT segment, branch_id, application_date AS ds, sum(case_count) AS y
    FROM daily_cases WHERE branch_id IS NOT NULL AND isfinite(case_count) GROUP BY ALL)"""
_BRANCH_COUNT_SQL = "SELECT count(DISTINCT branch_id) FROM daily_cases"


def dense_spline(
    x: np.ndarray, y: np.ndarray, at: np.ndarray, degree: int
) -> np.ndarray:
    """Evaluate a reference interpolating spline using a full B-spline basis and a dense linear solve."""
    if len(x) <= degree:
        return np.full(len(at), np.nan)
    interior_knots = ((x[:-1] + x[1:]) / 2)[1:-1] if degree == 2 else x[2:-2]
    boundary_offsets = np.arange(1, degree + 2)
    knots = np.concatenate(
        [x[0] - boundary_offsets[::-1], interior_knots, x[-1] + boundary_offsets]
    )

    def evaluate_basis(points: np.ndarray) -> np.ndarray:
        points = points[:, None]
        values = ((knots[:-1] <= points) & (points < knots[1:])).astype(float)
        for order in range(1, degree + 1):
            weights = (points - knots[:-order]) / (knots[order:] - knots[:-order])
            values = (weights * values)[:, :-1] + ((1 - weights) * values)[:, 1:]
        return values

    return evaluate_basis(at) @ np.linalg.solve(evaluate_basis(x), y)


def spline_gap_fill(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT * FROM (
            SELECT segment, branch_id, unnest(range(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds,
                count(*)::INT AS n_known
            FROM {_KNOWN_CASES_SQL} GROUP BY 1, 2
        ) ANTI JOIN {_KNOWN_CASES_SQL} USING (segment, branch_id, ds)""")
    day_index_sql = (
        "SELECT *, (ds - DATE '2017-01-01')::DOUBLE AS x FROM {} ORDER BY ds"
    )
    observed = outcome.query(day_index_sql.format(_KNOWN_CASES_SQL)).groupby(
        ["segment", "branch_id"]
    )
    for key, gaps in outcome.query(day_index_sql.format("result")).groupby(
        ["segment", "branch_id"]
    ):
        points = observed.get_group(key)
        for column, degree in {"quadratic": 2, "cubic": 3}.items():
            expected = dense_spline(
                points.x.to_numpy(), points.y.to_numpy(), gaps.x.to_numpy(), degree
            )
            np.testing.assert_allclose(gaps[column], expected, rtol=1e-7, atol=1e-7)


def branch_seasonal_forecast(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT * FROM (
            SELECT segment, branch_id, unnest(range(min(ds), max(ds) + 88, INTERVAL 1 DAY))::DATE AS ds
            FROM {_KNOWN_CASES_SQL} GROUP BY 1, 2 HAVING count(*) > 1
        ) LEFT JOIN {_KNOWN_CASES_SQL} USING (segment, branch_id, ds)""")
    outcome.has_columns("""
        SELECT segment, branch_id, ds, y - yhat AS residual,
            trend * (1 + weekly + monthly + yearly + holiday) AS yhat
        FROM result WHERE isfinite(yhat)""")
    outcome.always(
        "holiday = 0 OR strftime(ds, '%m-%d') IN ('01-26', '08-15', '10-02')"
    )
    differences_sql = """(
        SELECT weekly - lag(weekly, 7, weekly) OVER days AS week_on_week,
            monthly - lag(monthly, 61, monthly) OVER days AS over_two_months,
            if(ds > max(ds) OVER whole - 87, lead(trend) OVER days - 2 * trend + lag(trend) OVER days, 0) AS bend
        FROM result WINDOW whole AS (PARTITION BY segment, branch_id), days AS (whole ORDER BY ds))"""
    outcome.always(
        "abs(week_on_week) + abs(over_two_months) + abs(coalesce(bend, 0)) < 1e-7",
        differences_sql,
    )
    segment_r2 = outcome.query("""
        SELECT 1 - sum(squares) / sum(spread) AS share FROM (
            SELECT segment, sum(residual ** 2) AS squares, var_pop(y) * count(y) AS spread
            FROM result GROUP BY segment, branch_id
        ) GROUP BY segment""")
    outcome.exceeds(
        "explained", segment_r2.share.min(), 0.3, outcome.rows.y.count() >= 1000
    )


def branch_event_effects(outcome: Outcome) -> None:
    spans = f"(SELECT segment, branch_id, min(ds) AS opened, max(ds) AS closed FROM {_KNOWN_CASES_SQL} GROUP BY ALL)"
    outcome.has_columns(f"SELECT segment, branch_id FROM {spans}")
    month_end_condition = (
        "if(last_day(opened) <= closed, isfinite(month_end), month_end IS NULL)"
    )
    outcome.always(month_end_condition, f"result NATURAL JOIN {spans}")
    uplifts = outcome.rows.month_end[outcome.rows.segment == 1].dropna()
    outcome.exceeds(
        "busier_at_month_end", (uplifts > 0).mean(), 0.8, len(uplifts) >= 15
    )


def blended_case_forecast(outcome: Outcome) -> None:
    outcome.has_columns(
        f"""
        SELECT segment, branch_id, latest + unnest(generate_series(1, if(segment = 1, 87, 93)))::INT AS ds
        FROM (SELECT DISTINCT segment, branch_id FROM {_KNOWN_CASES_SQL})
        NATURAL JOIN (SELECT segment, max(application_date) AS latest FROM daily_cases GROUP BY 1)"""
    )
    outcome.has_columns("""
        SELECT segment, branch_id, ds, if(
            segment = 1, least(greatest(0.3 * trees_a + 0.35 * trees_b + 0.35 * seasonal, 0), 4500),
            (trees_a + trees_b) / 2
        ) AS prediction
        FROM result""")
    outcome.always(
        "isfinite(trees_a + trees_b) AND if(segment = 1, isfinite(seasonal), seasonal IS NULL)"
    )
    correlation = outcome.value(
        f"""
        SELECT coalesce(corr(ahead, usual), 0)
        FROM (SELECT segment, branch_id, avg(prediction) AS ahead FROM result GROUP BY ALL)
        NATURAL JOIN (SELECT segment, branch_id, avg(y) AS usual FROM {_KNOWN_CASES_SQL} GROUP BY ALL)"""
    )
    outcome.exceeds(
        "correlation", correlation, 0.7, outcome.value(_BRANCH_COUNT_SQL) >= 20
    )


def daily_case_forecast(outcome: Outcome) -> None:
    outcome.has_columns("""
        WITH totals AS (
            SELECT segment, application_date AS ds, sum(case_count) AS actual
            FROM daily_cases WHERE isfinite(case_count) GROUP BY ALL
        ), steps AS (
            SELECT segment, max(ds) AS latest, if(segment = 1, 87, 93) AS h,
                unnest(generate_series(1 - if(segment = 1, 87, 93), if(segment = 1, 87, 93)))::INT AS step
            FROM totals GROUP BY segment
        )
        SELECT * FROM (SELECT segment, latest + step AS ds, if(step > 0, 'forecast', 'backtest') AS kind FROM steps)
        LEFT JOIN totals USING (segment, ds)""")
    outcome.always("isfinite(prediction)")
    mape = outcome.query(
        "SELECT avg(abs(prediction / nullif(actual, 0) - 1)) AS e FROM result GROUP BY segment"
    )
    outcome.exceeds(
        "accuracy", 1 - mape.e.max(), 0.82, outcome.value(_BRANCH_COUNT_SQL) >= 20
    )

    # With the Friday uplift removed, a month-end forecast is its multiplier times its block's pre-adjustment mean.
    forecast = outcome.query("""
        SELECT prediction / if(isodow(ds) = 5, 1.1, 1) AS value FROM result
        WHERE segment = 1 AND kind = 'forecast' ORDER BY ds""").value.to_numpy()
    for month_end, block in {25: slice(0, 30), 56: slice(30, 60)}.items():
        other_days_mean = (forecast[block].sum() - forecast[month_end]) / 29
        assert abs(forecast[month_end] / other_days_mean - 1.3) < 0.05
    history = outcome.query("""
        SELECT sum(case_count) AS y FROM daily_cases
        WHERE segment = 1 AND isfinite(case_count) GROUP BY application_date""").y
    assert abs(forecast[85] / np.mean([*history, *forecast]) - 1.3) < 0.03


def holiday_calendar_forecast(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT *, [name FOR name IN [
            if(ds IN ('2017-09-30', '2018-10-19', '2019-10-08'), 'first', NULL),
            if(strftime(ds, '%m-%d') IN ('01-26', '08-15', '10-02'), 'national', NULL),
            if(ds BETWEEN '2017-09-21' AND '2017-09-30' OR ds BETWEEN '2018-10-09' AND '2018-10-18'
                OR ds BETWEEN '2019-09-29' AND '2019-10-08', 'season', NULL),
            if(ds IN ('2017-08-25', '2018-09-13', '2019-09-02'), 'second', NULL)
        ] IF name IS NOT NULL] AS holidays
        FROM (
            SELECT segment, branch_id, max(ds) + unnest(generate_series(1, 87))::INT AS ds
            FROM {_KNOWN_CASES_SQL} GROUP BY 1, 2 HAVING count(*) > 1)""")
    outcome.has_columns("""
        SELECT segment, branch_id, ds, if(isodow(ds) = 5, 1.1, 1) * if(
            row_number() OVER days = 86, 0.7 * lead(baseline + holiday_effect) OVER days, baseline + holiday_effect
        ) AS forecast
        FROM result WINDOW days AS (PARTITION BY segment, branch_id ORDER BY ds)""")
    outcome.always(
        "isfinite(baseline + holiday_effect) AND (len(holidays) > 0 OR holiday_effect = 0)"
    )
    for event, sign in {"national": -1, "second": 1}.items():
        effect = outcome.value(
            f"SELECT avg(holiday_effect) FROM result WHERE segment = 1 AND '{event}' IN holidays"
        )
        outcome.exceeds(event, sign * effect, 0, outcome.value(_BRANCH_COUNT_SQL) >= 20)


def robust_case_forecast(outcome: Outcome) -> None:
    outcome.has_columns(
        """
        WITH known AS (
            SELECT segment, application_date AS ds, sum(case_count) AS actual
            FROM daily_cases WHERE isfinite(case_count) GROUP BY ALL
        )
        FROM known UNION ALL
        SELECT segment, max(ds) + unnest(range(1, if(segment = 1, 88, 94)))::INT, NULL FROM known GROUP BY segment"""
    )
    outcome.has_holdout(0.2, labelled="actual IS NOT NULL")
    outcome.always("isfinite(prediction)")
    error = outcome.value(
        "SELECT median(abs(prediction / nullif(actual, 0) - 1)) FROM result WHERE split = 'valid'"
    )
    outcome.exceeds("accuracy", 1 - error, 0.88, outcome.value(_BRANCH_COUNT_SQL) >= 20)
