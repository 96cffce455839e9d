import numpy as np

from tests.job_properties.outcome import Outcome, r2

_VOLUMES_SQL = """(
    SELECT DISTINCT * REPLACE (
        finite(price) AS price, finite(net_price) AS net_price, finite(promotions) AS promotions,
        finite(volume) AS volume, finite(item_weight) AS item_weight, finite(avg_max_temp) AS avg_max_temp
    ) FROM monthly_volumes)"""
_JOINED_SQL = f"result JOIN {_VOLUMES_SQL} USING (agency, sku, year_month)"
_KNOWN_VOLUME_COUNT_SQL = f"(SELECT count(volume) FROM {_VOLUMES_SQL})"


def cross_validated_log_model(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT agency, sku, year_month, if(volume >= 0, year_month % 5, NULL) AS fold
        FROM {_VOLUMES_SQL} WHERE price > 0 AND avg_population > 0""")
    rows = outcome.query(f"SELECT * FROM {_JOINED_SQL}")
    design = np.column_stack(
        [np.ones(len(rows)), np.log(rows.price), np.log(rows.avg_population)]
    )
    fold_predictions = []
    for fold in range(5):
        train_mask = (rows.fold.notna() & (rows.fold != fold)).to_numpy()
        solution, _, rank, _ = np.linalg.lstsq(
            design[train_mask], np.log1p(rows.volume[train_mask]), rcond=1e-10
        )
        fold_predictions.append(
            design @ solution if rank == 3 else np.full(len(rows), np.nan)
        )
    expected = np.select(
        [rows.fold == fold for fold in range(5)],
        fold_predictions,
        np.mean(fold_predictions, axis=0),
    )
    np.testing.assert_allclose(rows.log_prediction, expected, rtol=1e-8, atol=1e-9)
    np.testing.assert_allclose(
        rows.prediction, np.expm1(np.maximum(expected, 0)), rtol=1e-7, atol=1e-9
    )


def grid_search_trials(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT [8, 16][range // 4 + 1] AS rounds, [4, 5][range // 2 % 2 + 1] AS max_depth,
            [70, 75][range % 2 + 1] AS row_pct, {_KNOWN_VOLUME_COUNT_SQL} AS n
        FROM range(8)""")
    outcome.has_columns("""
        SELECT rounds, max_depth, row_pct, list_avg(fold_rmse) AS mean_rmse,
            row_number() OVER (ORDER BY result.mean_rmse, rounds, max_depth, row_pct) = 1 AS is_best
        FROM result WHERE len(fold_rmse) = 4""")
    target_std = outcome.query(f"SELECT volume FROM {_VOLUMES_SQL}").volume.std()
    outcome.exceeds(
        "gain",
        1 - outcome.rows.mean_rmse.min() / target_std,
        0.1,
        outcome.value(_KNOWN_VOLUME_COUNT_SQL) >= 5000,
    )


def forest_volume_trials(outcome: Outcome) -> None:
    assert sorted(outcome.rows.max_depth) == [4, 8]
    outcome.has_columns("""
        SELECT max_depth, list_avg(holdout_rmse) AS mean_rmse, list_stddev_pop(holdout_rmse) AS std_rmse
        FROM result WHERE len(holdout_rmse) = 3""")
    target_std = outcome.query(f"SELECT volume FROM {_VOLUMES_SQL}").volume.std()
    outcome.exceeds(
        "gain",
        1 - outcome.rows.mean_rmse.max() / target_std,
        0.2,
        outcome.value(_KNOWN_VOLUME_COUNT_SQL) >= 5000,
    )


def price_demand_prediction(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT agency, sku, year_month, coalesce(volume >= 0, false) AS labelled,
            (price - net_price) / nullif(price, 0) AS discount,
            ['low', 'mid', 'high'][1 + (price > 210)::INT + (price > 380)::INT] AS price_range
        FROM {_VOLUMES_SQL}""")
    outcome.always(
        "if(n_models = 0, prediction IS NULL, prediction >= 0) AND (labelled OR n_models = 10)"
    )
    rows = outcome.query(f"SELECT * FROM {_JOINED_SQL} WHERE labelled AND n_models > 0")
    r2_score = r2(np.log1p(rows.volume), np.log1p(rows.prediction))
    outcome.exceeds("r2", r2_score, 0.4, outcome.value(_KNOWN_VOLUME_COUNT_SQL) >= 5000)


def outlet_volume_prediction(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT agency, sku, year_month, volume IS NOT NULL AS labelled,
            CASE WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
                WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END AS fat_content,
            coalesce(item_weight, avg(item_weight) FILTER (item_type IS NOT NULL) OVER (PARTITION BY item_type))
                AS weight
        FROM {_VOLUMES_SQL}""")
    outcome.has_holdout(0.2)
    outcome.always("isfinite(prediction)")
    valid = outcome.query(f"SELECT * FROM {_JOINED_SQL} WHERE split = 'valid'")
    outcome.exceeds(
        "r2",
        r2(valid.volume, valid.prediction),
        0.25,
        outcome.value(_KNOWN_VOLUME_COUNT_SQL) >= 5000,
    )


def volume_count_prediction(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        SELECT agency, sku, year_month, promotions / nullif(price, 0) AS promotion_share,
            avg_population / nullif(net_price, 0) AS people_per_price,
            nullif(count(item_type) OVER (PARTITION BY item_type), 0) / count(*) OVER () AS type_frequency
        FROM {_VOLUMES_SQL}""")
    outcome.always("(split = 'test') = (volume IS NULL)", _JOINED_SQL)
    outcome.has_holdout(0.15, labelled="split <> 'test'")
    outcome.has_searched(settings=10, folds=8)
    outcome.always(
        "isfinite(raw_prediction) AND units = greatest(floor(raw_prediction), 0)"
    )
    valid = outcome.query(f"SELECT * FROM {_JOINED_SQL} WHERE split = 'valid'")
    outcome.exceeds(
        "r2",
        r2(valid.volume, valid.raw_prediction),
        0.25,
        outcome.value(_KNOWN_VOLUME_COUNT_SQL) >= 5000,
    )


def monthly_volume_forecast(outcome: Outcome) -> None:
    outcome.has_columns(f"""
        WITH dated AS (
            SELECT *, strftime(strptime(max(year_month) OVER ()::TEXT, '%Y%m') + INTERVAL 1 MONTH, '%Y%m')::INT
                AS coming
            FROM {_VOLUMES_SQL}
        )
        SELECT DISTINCT agency, sku, coming AS year_month,
            avg(avg_max_temp) FILTER (year_month % 100 = coming % 100) OVER (PARTITION BY agency)
                AS temp_estimate,
            avg(price) FILTER (year_month % 100 = coming % 100) OVER (PARTITION BY sku) AS price_estimate
        FROM dated""")
    outcome.always("isfinite(forecast) AND forecast >= 0")
    correlation = outcome.value(
        f"""
        SELECT coalesce(corr(forecast, usual), 0)
        FROM result NATURAL JOIN (SELECT agency, sku, avg(volume) AS usual FROM {_VOLUMES_SQL} GROUP BY ALL)"""
    )
    outcome.exceeds("correlation", correlation, 0.5, len(outcome.rows) >= 100)


def price_response_models(outcome: Outcome) -> None:
    outcome.has_columns(f"SELECT agency, sku, year_month FROM {_VOLUMES_SQL}")
    for _, series in outcome.query(f"SELECT * FROM {_JOINED_SQL}").groupby(
        ["agency", "sku"]
    ):
        design = (
            series[["price", "net_price", "promotions", "avg_max_temp"]]
            .assign(one=1)
            .where(series.price > 0)
        )
        train_mask = design.notna().all(axis=1) & (series.volume >= 0)
        targets = np.append(np.log1p(series.volume[train_mask]), np.zeros(4))
        coefs = (
            np.linalg.lstsq(np.vstack([design[train_mask], np.eye(4, 5)]), targets)[0]
            if train_mask.any()
            else [np.nan] * 5
        )
        assert (series.n == train_mask.sum()).all()
        expected = np.expm1(np.maximum(design.to_numpy() @ coefs, 0))
        np.testing.assert_allclose(series.prediction, expected, rtol=1e-7, atol=1e-9)
