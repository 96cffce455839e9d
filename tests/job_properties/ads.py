import pytest

from tests.job_properties.outcome import Outcome, auc

_WITH_CLICKS_SQL = (
    "SELECT * FROM result JOIN ad_impressions USING (session_id) WHERE labelled"
)


def ad_click_scoring(outcome: Outcome) -> None:
    outcome.has_columns("""
        WITH products AS (
            SELECT product, count(*) / sum(count(*)) OVER () AS popularity,
                100 * avg((user_action = 'interest')::INT) AS interest_pct
            FROM user_logs WHERE product IS NOT NULL AND user_action IS NOT NULL GROUP BY product
        )
        SELECT session_id, has_label(is_click) AS labelled, popularity, interest_pct
        FROM ad_impressions LEFT JOIN products USING (product)""")
    outcome.always(
        "if(n_models = 0, score IS NULL, score BETWEEN 0 AND 1) AND (labelled OR n_models = 8)"
    )
    rows = outcome.query(_WITH_CLICKS_SQL)
    for _, class_rows in rows.groupby("is_click"):
        assert class_rows.n_models.sum() == 8 * round(len(class_rows) / 5)
    scored = rows.dropna(subset="score")
    assert len(scored) > 0.7 * len(rows) or len(rows) < 100
    outcome.exceeds("auc", auc(scored.is_click, scored.score), 0.58, len(rows) >= 4000)


def ad_click_forest(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT session_id, has_label(is_click) AS labelled, hour(date_time)::INT AS hour_of_day
        FROM ad_impressions""")
    outcome.has_holdout(0.2)
    outcome.always("score BETWEEN 0 AND 1 AND predicted = (score > 0.5)::INT")
    rows = outcome.query(_WITH_CLICKS_SQL)
    for _, class_rows in rows.groupby("is_click"):
        assert (class_rows.split == "valid").sum() == round(len(class_rows) / 5)
    valid = rows[rows.split == "valid"]
    outcome.exceeds("auc", auc(valid.is_click, valid.score), 0.56, len(rows) >= 40_000)
    assert outcome.report("valid_auc")[0]["auc"] == pytest.approx(
        auc(valid.is_click, valid.score)
    )


def campaign_click_scoring(outcome: Outcome) -> None:
    outcome.has_columns("""
        WITH users AS (
            SELECT user_id, avg((user_action = 'interest')::INT) AS x FROM user_logs GROUP BY user_id
        ), joined AS (
            SELECT session_id, is_click, x, total_links AS y
            FROM ad_impressions LEFT JOIN users USING (user_id) LEFT JOIN campaigns USING (campaign_id)
        )
        SELECT session_id, has_label(is_click) AS labelled,
            (x - min(x) OVER ()) / nullif(max(x) OVER () - min(x) OVER (), 0) AS interest_scaled,
            (y - min(y) OVER ()) / nullif(max(y) OVER () - min(y) OVER (), 0) AS links_scaled
        FROM joined""")
    outcome.has_holdout(0.2)
    outcome.always("score BETWEEN 0 AND 1")
    rows = outcome.query(_WITH_CLICKS_SQL)
    valid = rows[rows.split == "valid"]
    outcome.exceeds("auc", auc(valid.is_click, valid.score), 0.58, len(rows) >= 40_000)


def stream_impression_scoring(outcome: Outcome) -> None:
    smoothed_mean_exprs = [
        f"""(sum(click) FILTER ({key} IS NOT NULL) OVER (PARTITION BY {key}) + 5 * avg(click) OVER ())
            / (count(click) OVER (PARTITION BY {key}) + 5) AS {key.removesuffix("_id")}_mean"""
        for key in ["user_id", "product", "campaign_id"]
    ]
    outcome.has_columns(f"""
        SELECT session_id, {", ".join(smoothed_mean_exprs)}
        FROM (SELECT *, if(is_click IN (0, 1), is_click, NULL) AS click FROM ad_impressions)
        QUALIFY click IS NULL""")
    outcome.always("score BETWEEN 0 AND 1")
    correlation = outcome.value(
        "SELECT coalesce(corr(score, user_mean + product_mean + campaign_mean), 0) FROM result"
    )
    outcome.exceeds(
        "correlation",
        correlation,
        0,
        outcome.value("SELECT count(is_click) FROM ad_impressions") >= 4000,
    )


def user_campaign_rating(outcome: Outcome) -> None:
    outcome.has_columns(
        """
        SELECT user_id, campaign_id, count(*) AS shows, avg(is_click) FILTER (is_click IN (0, 1)) AS click_rate,
            avg(click_rate) OVER (
                PARTITION BY user_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
                EXCLUDE CURRENT ROW
            ) AS user_rate,
            avg(shows) OVER (PARTITION BY user_id) AS user_shows
        FROM ad_impressions WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL GROUP BY 1, 2"""
    )
    outcome.always("isfinite(prediction)")
    rated = outcome.rows.dropna(subset="click_rate")
    correlation = outcome.value(
        "SELECT coalesce(corr(click_rate, prediction), 0) FROM result"
    )
    outcome.exceeds("correlation", correlation, 0.08, len(rated) >= 3000)


def hourly_load_prediction(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT product, date_trunc('hour', date_time) AS hour_start, count(*) AS actual,
            if(hour_start::DATE > (SELECT max(date_time)::DATE - 7 FROM user_logs), 'test', 'train') AS split
        FROM user_logs WHERE product IS NOT NULL GROUP BY 1, 2""")
    outcome.always("isfinite(prediction)")
    correlation = outcome.value(
        "SELECT coalesce(corr(actual, prediction), 0) FROM result WHERE split = 'test'"
    )
    outcome.exceeds(
        "correlation", correlation, 0.3, (outcome.rows.split == "train").sum() >= 30_000
    )
    train_rmse = outcome.value(
        "SELECT sqrt(avg((actual - prediction) ** 2)) FROM result WHERE split = 'train'"
    )
    bias = outcome.value(
        "SELECT avg(prediction) / avg(actual) - 1 FROM result WHERE split = 'train'"
    )
    rmse_report = outcome.report("rmse_per_round")
    pooled_rmse = (sum(rmse**2 for rmse in rmse_report["best_per_split"]) / 5) ** 0.5
    assert pooled_rmse == pytest.approx(train_rmse, rel=0.05) and abs(bias) < 0.01


def send_time_click_rates(outcome: Outcome) -> None:
    outcome.has_columns("""
        SELECT coalesce(communication_type, 'unknown') AS communication_type,
            (isodow(date_time) - 1)::INT AS day_of_week, hour(date_time)::INT AS hour_of_day, count(*) AS sends,
            count(*) FILTER (has_label(is_click)) AS labelled_sends,
            avg(is_click) FILTER (has_label(is_click)) AS click_rate,
            date_trunc('minute', min(date_time)) AS first_sent, date_trunc('minute', max(date_time)) AS last_sent
        FROM ad_impressions LEFT JOIN campaigns USING (campaign_id) GROUP BY 1, 2, 3""")


def approximate_log_profile(outcome: Outcome) -> None:
    exact_sql = """(
        SELECT grain, group_value, count(*) AS n_rows, count(DISTINCT user_id) AS users
        FROM (
            SELECT user_id, unnest(['product', 'day', 'all']) AS grain,
                unnest([product, date_time::DATE::TEXT, 'all']) AS group_value
            FROM user_logs
        )
        WHERE group_value IS NOT NULL GROUP BY ALL)"""
    outcome.has_columns(f"SELECT * EXCLUDE (users) FROM {exact_sql}")
    rows = outcome.query(
        f"SELECT users, abs(approx_users - users) AS error FROM result NATURAL JOIN {exact_sql}"
    )
    assert (rows.error <= (0.15 * rows.users).clip(lower=3)).all()
    assert (rows.error > (0.05 * rows.users).clip(lower=2)).sum() <= 0.05 * len(rows)
