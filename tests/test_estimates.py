"""Validate sketches against exact results, and models against holdout rows and simple baselines."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from math import isfinite, log1p, sqrt

import numpy as np
import pytest

from lendlake.learning import categories, forecast, limits, segments
from lendlake.operators.days import application_days
from lendlake.operators.enrich import cast_statement_types
from lendlake.operators.metrics import credit_metrics
from lendlake.operators.service import latest_decisions
from lendlake.plans.staging import staged
from lendlake.queries import portfolio
from lendlake.queries.inputs import Inputs
from tests.support import bronze, make_df, collect_rows, collect_sorted_values


@pytest.fixture(scope="module")
def inputs(spark, landed):
    return Inputs(spark, landed.path)


@pytest.fixture(scope="module")
def typed(landed):
    return landed.defined("typed_rows")


@pytest.fixture(scope="module")
def few_metrics(spark):
    """Return metrics for three training applications and one holdout, all without a balance."""
    transactions = [
        {"request_id": request_id, "deposits": "100"}
        for request_id in ("R1", "R2", "R3", "RA")
    ]
    return staged(credit_metrics(application_days(bronze(*transactions))), "metrics")


def only(rows, split):
    return [row for row in rows if row["split"] == split]


def test_approx_quantiles_are_within_rank_tolerance(spark, landed, typed):
    amounts = defaultdict(list)
    for row in typed:
        for direction, amount in (
            ("deposit", row["money_in"]),
            ("withdrawal", row["money_out"]),
        ):
            if amount:
                amounts[row["financial_institution"], direction].append(float(amount))
    groups = collect_rows(portfolio.approx_amount_quantiles(spark, landed.path))
    assert len(groups) == len(amounts)
    for group in groups:
        sorted_amounts = sorted(
            amounts[group["financial_institution"], group["direction"]]
        )
        count = len(sorted_amounts)
        tolerance = 0.002 * len(sorted_amounts) + 1
        assert (group["amount_count"], group["min_amount"], group["max_amount"]) == (
            count,
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for percentile in (50, 90, 99):
            estimate = group[f"p{percentile}"]
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * count
                <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_tolerance(spark, landed, typed):
    by_period = defaultdict(list)
    for row in typed:
        for period in (str(row["date"])[:7], str(row["date"])[:4], "all"):
            by_period[period].append((row["email"].lower(), row["account_number"]))
    estimates = collect_sorted_values(
        portfolio.approx_active_accounts(spark, landed.path), "*"
    )
    assert [row[:2] for row in estimates] == sorted(
        (p, len(rows)) for p, rows in by_period.items()
    )
    for period, _, *approx_counts in estimates:
        exact_counts = [len(set(values) - {""}) for values in zip(*by_period[period])]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_subcategory_model_beats_first_word_baseline(landed, inputs, lake):
    first_word_by_seq = {
        row["seq"]: tuple((row["description"] or "").upper().split()[:1])
        for row in landed.rows("bronze_transactions")
    }
    rows = collect_rows(categories.categorize_transactions(lake, inputs.bronze()))
    train = only(rows, "train")
    test = only(rows, "test")
    label_counts = Counter(row["label"] for row in train)
    label_counts_by_word = defaultdict(Counter)
    for row in train:
        label_counts_by_word[first_word_by_seq[row["seq"]]][row["label"]] += 1

    baseline_accuracy = statistics.mean(
        row["label"]
        == label_counts_by_word.get(
            first_word_by_seq[row["seq"]], label_counts
        ).most_common(1)[0][0]
        for row in test
    )
    accuracy = statistics.mean(row["label"] == row["predicted"] for row in test)
    assert accuracy > baseline_accuracy
    assert len(rows) == len(first_word_by_seq)
    assert all(
        row["predicted"] in label_counts and 0 <= row["confidence"] <= 1 for row in rows
    )
    (report,) = collect_rows(lake.report(categories.MODEL_NAME).read())
    assert report["accuracy"] == pytest.approx(accuracy)
    assert report["baseline_accuracy"] == pytest.approx(baseline_accuracy, abs=0.02)


@pytest.mark.parametrize(("train_label", "predicted"), [("rent", "rent"), ("", None)])
def test_holdout_labels_do_not_leak_into_training(lake, train_label, predicted):
    bronze_df = bronze(
        {"description": "LEASE", "subcategory": train_label, "amount": float("inf")},
        {
            "description": "PETROL",
            "subcategory": "fuel",
            "request_id": "RA",
            "amount": float("nan"),
        },
        {"request_id": None},
    )
    assert collect_sorted_values(
        categories.categorize_transactions(lake, bronze_df), "predicted"
    ) == 3 * [(predicted,)]


def test_limit_model_beats_median_baseline(inputs, lake):
    rows = collect_rows(
        limits.train_limit_model(
            lake, inputs.metrics(), latest_decisions(inputs.replies())
        )
    )
    median = statistics.median(row["service_limit"] for row in only(rows, "train"))
    test = only(rows, "test")
    error = statistics.mean(
        abs(log1p(row["predicted_limit"]) - log1p(row["service_limit"])) for row in test
    )
    baseline_error = statistics.mean(
        abs(log1p(median) - log1p(row["service_limit"])) for row in test
    )
    assert error <= 0.75 * baseline_error
    assert all(
        isfinite(row["predicted_limit"]) and row["predicted_limit"] >= 0 for row in rows
    )
    reported = collect_sorted_values(
        lake.report(limits.NAME).read(), "error", "baseline_error"
    )
    assert reported == [pytest.approx((error, baseline_error), rel=0.02)]


@pytest.mark.parametrize(
    ("train_limit", "predicted"), [(500.0, pytest.approx(500)), (-1.0, None)]
)
def test_holdout_limits_do_not_leak_into_training(
    lake, few_metrics, train_limit, predicted
):
    decision_rows = [
        ("ada@shop.example", "R1", train_limit),
        ("ada@shop.example", "RA", 9e6),
    ]
    decisions_df = make_df(
        "email string, request_id string, credit_limit double", decision_rows
    )
    predictions_df = limits.train_limit_model(lake, few_metrics, decisions_df)
    assert collect_sorted_values(predictions_df, "predicted_limit") == 4 * [
        (predicted,)
    ]


def test_forecast_is_competitive_with_last_month_baseline(inputs, lake, typed):
    histories = defaultdict(list)
    for row in typed:
        histories[row["email"], row["request_id"]].append(
            (row["date"], row["money_in"])
        )

    def sum_revenue(row, start_offset, end_offset):
        history = histories[row["email"], row["request_id"]]
        return float(
            sum(
                amount
                for day, amount in history
                if start_offset < (day - row["cutoff_date"]).days <= end_offset
            )
        )

    rows = collect_rows(forecast.forecast_revenue(lake, inputs.typed()))
    assert len(rows) == sum(
        (max(h)[0] - min(h)[0]).days >= 120 for h in histories.values()
    )
    assert all(row["actual_revenue"] == sum_revenue(row, 0, 10**6) for row in rows)
    assert all(
        isfinite(row["forecast_revenue"]) and row["forecast_revenue"] >= 0
        for row in rows
    )

    test = only(rows, "test")
    error = statistics.mean(
        abs(sqrt(row["backtest_revenue"]) - sqrt(row["actual_revenue"])) for row in test
    )
    baseline_error = statistics.mean(
        abs(sqrt(sum_revenue(row, -30, 0)) - sqrt(row["actual_revenue"]))
        for row in test
    )
    # A few dozen holdout applications can't reliably distinguish the model from the baseline.
    assert error < baseline_error * (1 if len(test) >= 300 else 1.25)
    reported = collect_sorted_values(
        lake.report(forecast.NAME).read(), "error", "baseline_error"
    )
    assert reported == [pytest.approx((error, baseline_error))]


def test_backtest_features_exclude_data_after_cutoff(spark):
    transactions = [
        {
            "request_id": request_id,
            "date": str(date(2024, 6, 1) - timedelta(days_ago)),
            "deposits": amount,
        }
        for request_id, post_cutoff_amount in (("quiet", "1"), ("booming", "9999"))
        for days_ago, amount in (
            (120, "50"),
            (30, "70"),
            (29, post_cutoff_amount),
            (0, post_cutoff_amount),
        )
    ]
    examples_df = forecast.forecast_examples(
        cast_statement_types(bronze(*transactions))
    )
    low_revenue_row, high_revenue_row = collect_sorted_values(
        examples_df, "actual_revenue", "backtest_features"
    )
    assert (low_revenue_row[0], high_revenue_row[0]) == (2, 19998)
    assert low_revenue_row[1] == high_revenue_row[1]


def test_segments_have_lower_inertia_than_size_quintiles(inputs, lake):
    segment_data = np.array(
        collect_sorted_values(
            segments.cash_flow_segments(lake, inputs.metrics()),
            *segments.FEATURE_COLUMNS,
            "segment",
        )
    )
    points = segment_data[:, :3] / segment_data[:, :3].std(axis=0)
    labels = segment_data[:, 3].astype(int)
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    nearest_centroid = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(
        axis=1
    )
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )

    assert (nearest_centroid == labels).mean() >= 0.97
    assert ((points - centroids[labels]) ** 2).sum() < baseline_inertia
    segment_sizes = collect_sorted_values(
        lake.report(segments.NAME).read(), "segment", "applications"
    )
    assert segment_sizes == list(enumerate(np.bincount(labels)))


def test_identical_applications_share_a_segment(lake, few_metrics):
    assert collect_sorted_values(
        segments.cash_flow_segments(lake, few_metrics), "segment"
    ) == 4 * [(0,)]
