"""Tests that evaluate models against a held-out month, exact solutions or synthetic cases."""

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from meterbook.models import key_misuse, next_month, segments, unit_prices
from meterbook.queries import insights
from meterbook.queries.common import amounts, costs
from meterbook.schema import (
    AMOUNT,
    CACHE_HIT,
    CACHE_MISS,
    COST,
    OUTPUT_TOKENS,
    REQUEST_COUNT,
)
from tests.support import (
    assert_rows,
    make_df,
    parse_leading_number,
    read_table,
    parse_iso_date,
    collect_rows,
    sample_dir,
)

MAY = date(2026, 5, 1)
METRICS = (CACHE_HIT, CACHE_MISS, OUTPUT_TOKENS, REQUEST_COUNT)


def make_usage_rows(
    user: str, day: str, *quantities: float | str, model: str = "m"
) -> list[tuple]:
    return [
        (user, day, model, "k", None, type_, None, str(amount))
        for type_, amount in zip(METRICS, quantities)
    ]


def test_spend_forecast_outperforms_last_month_baseline(spark):
    result = insights.forecast_account_spend(spark, sample_dir("sf0.1")).toPandas()
    baseline, actual, forecast = (
        np.log1p(result[f"{name}_cost"].clip(lower=0))
        for name in ("last", "actual", "forecast")
    )
    assert (
        len(result) >= 500
        and np.isfinite(forecast).all()
        and (result.forecast_cost >= 0).all()
    )
    assert ((forecast - actual) ** 2).mean() < 0.85 * ((baseline - actual) ** 2).mean()


def test_lapse_predictions_meet_auc_threshold_and_are_calibrated(spark):
    result = insights.predict_account_lapse(spark, sample_dir("sf0.1")).toPandas()
    n_lapsed = result.lapsed.sum()
    n_retained = (~result.lapsed).sum()
    roc_auc = (
        (
            result.lapse_probability.rank()[result.lapsed].sum()
            - n_lapsed * (n_lapsed + 1) / 2
        )
        / n_lapsed
        / n_retained
    )
    assert roc_auc >= 0.8
    assert result.lapse_probability.mean() == pytest.approx(
        result.lapsed.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    ("predict", "table", "outcome"),
    [
        (next_month.forecast_account_spend, costs, "actual_cost"),
        (next_month.predict_account_lapse, amounts, "lapsed"),
    ],
)
def test_no_data_leakage_from_target_month(spark, predict, table, outcome):
    df = table(spark, sample_dir("sf0.01"))
    with_future, without_future = (
        sorted(collect_rows(predict(input_df, MAY).drop(outcome)))
        for input_df in (df, df.where("utc_date < '2026-05'"))
    )
    assert [row[:-1] for row in with_future] == [row[:-1] for row in without_future]
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future], rel=1e-9
    )


def test_observed_values_in_prediction_output_are_exact(spark, awkward_dir):
    spend_by_month = defaultdict(lambda: defaultdict(int))
    active_days_by_month = defaultdict(lambda: defaultdict(set))
    for user, day, _, _, cost, currency in read_table(awkward_dir, COST.name):
        spend_by_month[parse_iso_date(day) and day[:7]][
            user, currency
        ] += parse_leading_number(cost)
    for user, day, *_ in read_table(awkward_dir, AMOUNT.name):
        active_days_by_month[parse_iso_date(day) and day[:7]][user].add(day)

    assert_rows(
        insights.forecast_account_spend(spark, awkward_dir).drop("forecast_cost"),
        [
            (*account, float(cost), float(spend_by_month["2026-05"][account]))
            for account, cost in spend_by_month["2026-04"].items()
        ],
    )
    assert_rows(
        insights.predict_account_lapse(spark, awkward_dir).drop("lapse_probability"),
        [
            (user, len(days), user not in active_days_by_month["2026-05"])
            for user, days in active_days_by_month["2026-04"].items()
        ],
    )


def test_models_use_and_log_fallback_without_training_data(spark, caplog):
    daily_values = [
        ("a", "2026-04-01", "3"),
        ("a", "2026-04-30", "1 est."),
        ("a", "2026-05-31", "9"),
    ]
    daily_values += [
        ("b", "2026-04-02", "-2"),
        ("b", "2026-06-01", "5"),
        ("c", "2026-04-31", "1"),
        ("d", "2026-03-01", "1"),
    ]
    cost_df = make_df(
        spark,
        COST.name,
        [(user, day, "m", "paid", cost, "") for user, day, cost in daily_values],
    )
    assert_rows(
        next_month.forecast_account_spend(cost_df, MAY),
        [("a", "", 4.0, 9.0, 4.0), ("b", "", -2.0, 0.0, 0.0)],
    )
    usage_df = make_df(
        spark,
        AMOUNT.name,
        [
            row
            for user, day, amount in daily_values
            for row in make_usage_rows(user, day, amount)
        ],
    )
    assert_rows(
        next_month.predict_account_lapse(usage_df, MAY),
        [("a", 2, False, 2 / 3), ("b", 1, True, 2 / 3)],
    )
    assert (
        len([record for record in caplog.records if record.name == next_month.__name__])
        == 2
    )


def test_models_fit_on_small_training_set(spark):
    user_days = [("stays", f"2026-0{month}-28") for month in (2, 3, 4)] + [
        ("left", "2026-03-01"),
        ("new", "2026-04-01"),
    ]
    usage_df = make_df(
        spark,
        AMOUNT.name,
        [row for user, day in user_days for row in make_usage_rows(user, day, 5)],
    )
    probabilities = dict(
        collect_rows(
            next_month.predict_account_lapse(usage_df, MAY).select(
                "user_id", "lapse_probability"
            )
        )
    )
    assert probabilities["stays"] < 0.5 < probabilities["new"]
    cost_df = make_df(
        spark, COST.name, [(user, day, "m", "paid", "9", "") for user, day in user_days]
    )
    forecasts = dict(
        collect_rows(
            next_month.forecast_account_spend(cost_df, MAY).select(
                "user_id", "forecast_cost"
            )
        )
    )
    assert forecasts["new"] < 1 < 8 < forecasts["stays"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segmentation_converges_with_low_within_cluster_variance(spark, scale):
    result = insights.segment_accounts(spark, sample_dir(scale)).toPandas()
    features = result[["hit_ratio", "log_input", "log_output"]].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [
            scaled_features[result.segment == segment].mean(axis=0)
            for segment in range(5)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(scaled_features)), result.segment].sum()
        <= 0.3 * (scaled_features**2).sum()
    )


def test_segmentation_computes_features_for_eligible_accounts_only(spark):
    rows = make_usage_rows("a", "", 30, 10, 8, 4) + make_usage_rows(
        "twin", "x", 30, 10, 8, 4
    )
    rows += make_usage_rows("no requests", "x", 1, 1, 1) + make_usage_rows(
        "no misses", "x", 1, 0, 1, 1
    )
    rows += make_usage_rows("negative", "x", -1, 5, 1, 1)
    result = segments.segment_accounts(make_df(spark, AMOUNT.name, rows))
    assert_rows(
        result, [(user, 0.75, np.log(11), np.log(3), 0) for user in ("a", "twin")]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_fitted_prices_match_least_squares_solution(spark, awkward_dir, scale):
    data_dir = awkward_dir if scale == "awkward" else sample_dir(scale)
    daily_tokens = defaultdict(lambda: np.zeros(3))
    daily_costs = defaultdict(lambda: defaultdict(float))
    samples = defaultdict(list)
    for user, day, model, _, _, type_, _, amount in read_table(data_dir, AMOUNT.name):
        daily_tokens[user, day, model] += (
            (np.array(METRICS[:3]) == type_) * float(parse_leading_number(amount)) / 1e6
        )
    for user, day, model, _, cost, currency in read_table(data_dir, COST.name):
        daily_costs[user, day, model][currency] += float(parse_leading_number(cost))
    for key in daily_costs.keys() & daily_tokens.keys():
        if len(daily_costs[key]) == 1:
            samples[key[2], *daily_costs[key]].append(
                [*daily_tokens[key], *daily_costs[key].values()]
            )

    fitted = collect_rows(insights.fit_unit_prices(spark, data_dir))
    assert fitted and {row[:3] for row in fitted} == {
        (*k, len(rows)) for k, rows in samples.items() if len(rows) >= 30
    }
    for model, currency, _, *prices, rmse in fitted:
        features, targets = np.hsplit(np.array(samples[model, currency]), [3])
        assert prices == pytest.approx(
            np.linalg.lstsq(features, targets[:, 0])[0], rel=1e-6
        )
        assert rmse == pytest.approx(
            np.sqrt(np.mean((features @ prices - targets[:, 0]) ** 2))
        )


def test_price_fit_is_exact_with_all_zero_and_collinear_features(spark):
    usage_rows = [
        row
        for n in range(1, 41)
        for row in make_usage_rows(f"u{n}", "d", 0, n * 1e9, n * 2e9)
    ]
    cost_rows = [
        (f"u{n}", "d", "m", "paid", str(n * 7000), "CNY") for n in range(1, 41)
    ]
    fit = unit_prices.fit_unit_prices(
        make_df(spark, COST.name, cost_rows), make_df(spark, AMOUNT.name, usage_rows)
    ).first()
    assert fit.hit_price == 0
    assert fit.miss_price + 2 * fit.output_price == pytest.approx(7)
    assert fit.rmse < 1e-6


def test_misuse_detection_flags_only_injected_anomalies(spark):
    rng = random.Random(6)
    anomalies = {
        ("runaway", 30): (1, 1, 1, 60),
        ("leaked", 1): (40, 40, 40, 40),
        ("leaked", 25): (40, 40, 40, 40),
        ("leaked", 26): (40, 40, 40, 40),
        ("repurposed", 35): (0.02, 0.1, 12, 1),
    }
    rows = []
    for user in ("runaway", "leaked", "repurposed", *(f"calm {n}" for n in range(20))):
        base_volume = 10 ** rng.uniform(3, 8)
        for day_offset in range(40):
            daily_volume = (
                base_volume
                * rng.lognormvariate(0, 0.25)
                * (0.01 if day_offset == 20 else 1)
            )
            baseline = [
                daily_volume * weight * rng.lognormvariate(0, 0.1)
                for weight in (6, 3, 1, 0.5)
            ]
            factors = anomalies.get((user, day_offset), (1, 1, 1, 1))
            rows += make_usage_rows(
                user, str(MAY + timedelta(day_offset)), *np.multiply(baseline, factors)
            )
    rows += make_usage_rows(
        "calm 0", str(MAY + timedelta(40)), "6,000", "3,000", "900", "500"
    )

    scored_df = key_misuse.detect_key_misuse(make_df(spark, AMOUNT.name, rows))
    assert scored_df.count() == 23 * 40 + 1
    flagged_df = scored_df.where("suspicious").select("user_id", "utc_date")
    assert_rows(
        flagged_df,
        [(user, str(MAY + timedelta(day_offset))) for user, day_offset in anomalies],
    )


def test_misuse_scores_are_finite_on_dirty_data_and_alert_rate_is_low(
    spark, awkward_dir
):
    assert np.isfinite(
        insights.detect_key_misuse(spark, awkward_dir).toPandas().score
    ).all()
    assert (
        0
        < insights.detect_key_misuse(spark, sample_dir("sf0.01"))
        .toPandas()
        .suspicious.mean()
        < 0.03
    )
