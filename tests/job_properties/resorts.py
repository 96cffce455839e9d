import numpy as np

from tests.job_properties.outcome import Outcome, r2

_LABELLED_COUNT_SQL = "SELECT count(finite(amount_spent)) FROM reservations"


def linear_spend_models(outcome: Outcome) -> None:
    features = [
        "roomnights",
        "total_pax",
        "room_type_booked_code",
        "resort_region_code",
    ]
    train = outcome.query(
        f"SELECT {', '.join(features)}, finite(amount_spent) AS y FROM reservations"
    ).dropna()
    x = train[features].to_numpy(float)
    y = train.y.to_numpy()
    designs = {
        "least_squares": (features, x, np.empty((0, 4))),
        "ridge": (
            [*features, "intercept"],
            np.column_stack([x, np.ones(len(x))]),
            np.eye(4, 5),
        ),
    }
    assert len(outcome.rows) == 9 and (outcome.rows.n == len(train)).all()
    for name, (terms, design, penalty) in designs.items():
        actual = (
            outcome.rows[outcome.rows.model_name == name].set_index("term").loc[terms]
        )
        solution, _, rank, _ = np.linalg.lstsq(
            np.vstack([design, penalty]), np.append(y, penalty[:, 0] * 0)
        )
        if rank < len(terms):
            assert actual[["coefficient", "rmse"]].isna().all(axis=None)
            continue
        np.testing.assert_allclose(actual.coefficient, solution, rtol=1e-8, atol=1e-10)
        np.testing.assert_allclose(
            actual.rmse, np.sqrt(np.mean((y - design @ solution) ** 2)), atol=1e-6
        )


def early_stopping_curve(outcome: Outcome) -> None:
    curve = outcome.rows.sort_values("round_no")
    assert curve.round_no.tolist() == list(range(1, len(curve) + 1))
    outcome.always("isfinite(train_rmse) AND isfinite(valid_rmse)")
    if outcome.value(_LABELLED_COUNT_SQL) < 100 and curve.empty:
        return
    best_round = int(curve.valid_rmse.to_numpy().argmin()) + 1
    assert curve.round_no[curve.is_best].tolist() == [best_round]
    assert len(curve) == min(best_round + 20, 250)
    assert curve.train_rmse.iloc[-1] <= curve.train_rmse.iloc[0] + 1e-12
    target_std = outcome.value(
        "SELECT stddev_pop(finite(amount_spent)) FROM reservations"
    )
    outcome.figures["best_round"] = best_round
    outcome.exceeds(
        "gain",
        1 - curve.valid_rmse.min() / target_std,
        0.05,
        outcome.value(_LABELLED_COUNT_SQL) >= 1500,
    )


def resort_spend_prediction(outcome: Outcome) -> None:
    outcome.has_columns(r"""
        WITH stays AS (
            SELECT reservation_id, memberid, finite(amount_spent) IS NOT NULL AS labelled,
                try_strptime(regexp_extract(COLUMNS('_date'), '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE
            FROM reservations
        )
        SELECT reservation_id, labelled, (checkout_date - checkin_date)::INT AS nights_stay,
            if(checkin_date >= booking_date, checkin_date - booking_date, NULL)::INT AS lead_days,
            nullif(count(memberid) OVER (PARTITION BY memberid, labelled), 0) AS member_visits
        FROM stays""")
    outcome.has_holdout(0.15)
    outcome.always("isfinite(prediction)")
    valid = outcome.query(
        "SELECT * FROM result JOIN reservations USING (reservation_id) WHERE split = 'valid'"
    )
    outcome.exceeds(
        "r2",
        r2(valid.amount_spent, valid.prediction),
        0.15,
        outcome.value(_LABELLED_COUNT_SQL) >= 1500,
    )
    *_, last = curve = outcome.report("rmse_per_round")
    (best,) = [entry for entry in curve if entry["is_best"]]
    assert best is not last
    assert (
        abs(
            best["valid_rmse"]
            - ((valid.amount_spent - valid.prediction) ** 2).mean() ** 0.5
        )
        < 1e-9
    )
