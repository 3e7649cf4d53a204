"""Check approximate results against their error bounds and evaluate models on held-out data."""

import random
from datetime import timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rowtide import ChangeFeed
from rowtide.jobs import customer_reports, profiles
from rowtide.operators import activity, forecast, sketches
from rowtide.operators.security import RowAccessPolicy
from tests.support import (
    END,
    to_multiset,
    connect_duckdb,
    frame,
    tick,
    make_versioned_table,
)


@pytest.fixture(params=["large_data_dir", "odd_data_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_changed_keys_is_within_five_percent(spark, folder):
    exact = connect_duckdb(folder).execute(
        """SELECT span, count(*), count(DISTINCT c_custkey)
        FROM customer_history, unnest([strftime(c_valid_to, '%Y-%m'), strftime(c_valid_to, '%Y'), 'all']) AS s (span)
        GROUP BY 1 ORDER BY 1"""
    )
    for estimate, (span, row_count, key_count) in zip(
        sorted(profiles.approx_changed_keys(spark, folder).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert (estimate.span, estimate.history_rows) == (span, row_count)
        assert abs(estimate.approx_customers - key_count) <= max(2, 0.05 * key_count)


def test_lifetime_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact = connect_duckdb(folder).execute(
        """SELECT strftime(valid_to, '%Y-%m'), list(date_diff('second', valid_from, valid_to))
        FROM production_history WHERE production_status_id > 0 AND valid_from < valid_to GROUP BY 1 ORDER BY 1"""
    )
    for estimate, (month, lifetimes) in zip(
        sorted(profiles.approx_version_lifetimes(spark, folder).collect()),
        exact.fetchall(),
        strict=True,
    ):
        assert (estimate.end_month, estimate.version_count, estimate.max_seconds) == (
            month,
            len(lifetimes),
            max(lifetimes),
        )
        for name, quantile in profiles.LIFETIME_QUANTILES.items():
            assert estimate[name] in lifetimes
            assert (
                mean(lifetime < estimate[name] for lifetime in lifetimes)
                <= quantile + 0.005
            )
            assert (
                mean(lifetime <= estimate[name] for lifetime in lifetimes)
                >= quantile - 0.005
            )


def test_hot_keys_are_found_and_counted_within_one_percent(spark, folder):
    reported = profiles.approx_hot_keys(spark, folder).collect()
    for table, key in {
        "production_history": "production_id",
        "customer_history": "c_custkey",
        "legacy_history": "id",
    }.items():
        counts = dict(
            connect_duckdb(folder)
            .execute(
                f"SELECT {key}, count(*) FROM {table} WHERE {key} NOT NULL GROUP BY 1"
            )
            .fetchall()
        )
        total, hot_keys = sum(counts.values()), {
            row.hot_key: row for row in reported if row.table_name == table
        }
        assert {
            value for value, row_count in counts.items() if row_count >= 0.02 * total
        } <= set(hot_keys)
        for value, row in hot_keys.items():
            assert row.total_rows == total and counts[value] >= 0.01 * total
            assert abs(row.approx_rows - counts[value]) <= 0.01 * total


def test_hot_key_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(500_000).select(
        F.when(F.col("id") % 50 == 0, -1).otherwise(F.col("id")).alias("key")
    )
    assert [
        row.hot_key for row in sketches.find_hot_keys(df, "key", 0.015).collect()
    ] == [-1]


def test_forecast_does_not_leak_future_data(spark):
    training_rows = [(1, 1, 0, 1), (1, 2, 1, 2), (1, 3, 2, 12), (1, 9, 12, END)]
    shared_prefix_rows = [
        (key, *step)
        for key in (2, 3)
        for step in [(1, 20, 22), (2, 22, 24), (3, 24, 25)]
    ]
    future_rows = [(2, 9, 25, END), (3, 1, 25, 90), (3, 2, 90, 200), (4, 3, 30, END)]
    table = make_versioned_table(
        spark, training_rows + shared_prefix_rows + future_rows, "id int, status int"
    )

    def predict_hours(split):
        forecast_df = forecast.forecast_remaining(table, "status", 3, 9, tick(split))
        return dict(
            forecast_df.select("id", F.col("predicted_seconds") / 3600).collect()
        )

    assert predict_hours(split=15) == {2: 20, 3: 20, 4: 10}
    assert predict_hours(split=12) == {2: None, 3: None, 4: None}


def test_flags_only_deviations_from_per_login_baseline(spark):
    # The logins and their activity are synthetic.
    rng, transactions = random.Random(5), []
    for _ in range(1500):
        transactions.append(
            ("clerk", rng.randint(8, 15), rng.randint(1, 3), "update", "A-H")
        )
    for _ in range(60):
        transactions.append(("cleaner", 22, rng.randint(30, 50), "delete", None))
    anomalies = {
        ("clerk", 9, 40, "update", "A-H"): "size",
        ("clerk", 9, 3, "update", "Q-Z"): "foreign_roles",
        ("clerk", 9, 4, "delete", None): "deletes",
        ("clerk", 2, 2, "update", "A-H"): "hour",
    }
    changes = [
        (
            txn * 100 + row_id,
            txn,
            tick(hour) + timedelta(days=txn % 7),
            login,
            op,
            row_id,
            role,
        )
        for txn, (login, hour, size, op, role) in enumerate([*anomalies, *transactions])
        for row_id in range(size)
    ]
    log_df = frame(
        spark,
        changes + changes[:500],
        "position int, txn int, at timestamp_ntz, login string, op string, id int, role string",
    )
    policy = RowAccessPolicy(
        frame(spark, [("clerk", "A-H")], "login_name string, role_name string"), "role"
    )
    flagged = activity.find_anomalous_transactions(
        activity.AuditedLog(
            log_df, ChangeFeed("position", "at"), policy, "id", "txn", "login"
        ),
        1e-3,
    )
    assert to_multiset(flagged.select("txn", "reasons")) == to_multiset(
        enumerate(anomalies.values())
    )


def test_unusual_login_activity_flags_bulk_transactions_and_few_others(
    spark, large_data_dir
):
    txn_sizes = (
        connect_duckdb(large_data_dir)
        .execute(
            "SELECT txn_id, count(DISTINCT change_id) FROM customer_feed GROUP BY 1"
        )
        .fetchall()
    )
    flagged = {
        row.txn_id
        for row in customer_reports.unusual_login_activity(
            spark, large_data_dir
        ).collect()
    }
    assert {txn for txn, size in txn_sizes if size > 25} <= flagged
    assert 0 < len(flagged) < len(txn_sizes) / 200
