"""Per-login activity auditing and anomaly detection for change logs."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.columns import all_matching_labels
from rowtide.operators.feeds import ChangeFeed
from rowtide.operators.security import RowAccessPolicy
from rowtide.operators.stamps import UNKNOWN_ACTOR
from rowtide.plans.checkpoints import materialize
from rowtide.plans.joins import join_lookup

# Each login's baseline is smoothed with this many average transactions, so a short history carries little weight.
PRIOR_TRANSACTIONS = 20
HOURS_PER_SHIFT = 4
# Variance floor, so a login whose transactions are all the same size is not flagged for a tiny deviation.
MIN_LOG_SIZE_VARIANCE = 0.1

_SHIFTS = range(24 // HOURS_PER_SHIFT)


@dataclass(frozen=True)
class AuditedLog:
    """A change feed's rows and the names of its key, transaction and login columns."""

    rows: DataFrame
    feed: ChangeFeed
    policy: RowAccessPolicy
    key: str
    transaction: str
    login: str

    def changes(self) -> DataFrame:
        """Return deduplicated changes, with `foreign_role` set on those that write a role the login does not hold."""
        feed, policy = self.feed, self.policy
        columns = [
            feed.position,
            feed.time,
            feed.op,
            self.key,
            self.transaction,
            self.login,
            policy.role_column,
        ]
        flagged_df = policy.flag_foreign_roles(
            self.rows.select(columns), self.login, "foreign_role"
        )
        return flagged_df.distinct().fillna({self.login: UNKNOWN_ACTOR})


def summarize_daily_activity(log: AuditedLog) -> DataFrame:
    """Count changes by operation, distinct transactions and keys, and foreign-role changes per login and UTC day."""
    feed = log.feed
    daily_groups = log.changes().groupBy(
        log.login, F.col(feed.time).cast("date").alias("change_date")
    )
    return daily_groups.agg(
        *(
            F.count_if(F.col(feed.op) == op).alias(f"{op}s")
            for op in ("insert", "update", "delete")
        ),
        F.count_distinct(log.transaction).alias("transactions"),
        F.count_distinct(log.key).alias("keys"),
        F.count_if("foreign_role").alias("foreign_role_changes"),
    )


def find_anomalous_transactions(
    log: AuditedLog, max_probability: float = 1e-4
) -> DataFrame:
    """Return transactions whose probability, given the login's other transactions, is below `max_probability`.

    Four features are modeled per login: transaction size, proportion of deletes, proportion of
    foreign-role changes, and time of day. `reasons` lists the anomalous features, and `score` is
    the highest surprisal (the negative log of the estimated probability).
    """
    transactions_df = materialize(_summarize_transactions(log))
    stat_columns = _login_stat_columns()
    totals = F.struct(*(F.sum(stat).alias(name) for name, stat in stat_columns.items()))
    login_stats_df = materialize(
        transactions_df.groupBy(log.login).agg(totals.alias("own"))
    )
    global_stats = login_stats_df.agg(
        F.struct(*(F.sum(F.col("own")[name]).alias(name) for name in stat_columns))
    ).scalar()

    def compute_baseline(name: str) -> Column:
        """Return the login's leave-one-out total for a statistic, smoothed with the global leave-one-out mean."""
        other_count = F.greatest(F.col("everyone.transactions") - 1, F.lit(1))
        global_mean = (F.col("everyone")[name] - stat_columns[name]).cast(
            "double"
        ) / other_count
        return (F.col("own")[name] - stat_columns[name]).cast(
            "double"
        ) + PRIOR_TRANSACTIONS * global_mean

    enriched_df = join_lookup(transactions_df, login_stats_df, [log.login]).withColumn(
        "everyone", global_stats
    )
    baselines_df = enriched_df.where(F.col("everyone.transactions") > 1).withColumns(
        {f"usual_{name}": compute_baseline(name) for name in stat_columns}
    )
    surprisals = {
        "size": _size_surprisal(),
        "deletes": _proportion_surprisal("delete_count"),
        "foreign_roles": _proportion_surprisal("foreign_role_count"),
        "hour": _hour_surprisal(),
    }
    threshold = -math.log(max_probability)
    scored_df = baselines_df.withColumns(surprisals).select(
        *transactions_df.columns,
        F.greatest(*surprisals).alias("score"),
        F.array_join(
            all_matching_labels((F.col(name) > threshold, name) for name in surprisals),
            ",",
        ).alias("reasons"),
    )
    return scored_df.where(F.col("score") > threshold)


def _summarize_transactions(log: AuditedLog) -> DataFrame:
    return (
        log.changes()
        .groupBy(log.transaction, log.login)
        .agg(
            F.min(log.feed.time).alias("txn_time"),
            F.count("*").alias("change_count"),
            F.count_if(F.col(log.feed.op) == "delete").alias("delete_count"),
            F.count_if("foreign_role").alias("foreign_role_count"),
        )
    )


def _login_stat_columns() -> dict[str, Column]:
    """Return a transaction's contribution to its login's statistics. Exact numeric types keep sums deterministic."""
    log_size = F.log("change_count").cast("decimal(8,6)")
    return {
        "transactions": F.lit(1),
        "log_size": log_size,
        "log_size_squared": (log_size * log_size).cast("decimal(10,6)"),
        **{
            name: F.col(name)
            for name in ("change_count", "delete_count", "foreign_role_count")
        },
        **{
            f"shift_{shift}": (_shift_index() == shift).cast("int") for shift in _SHIFTS
        },
    }


def _shift_index() -> Column:
    return F.floor(F.hour("txn_time") / HOURS_PER_SHIFT).cast("int")


def _size_surprisal() -> Column:
    """Estimate the surprisal of the transaction size from the upper tail of a log-normal distribution."""
    mean = F.col("usual_log_size") / F.col("usual_transactions")
    variance = (
        F.col("usual_log_size_squared") / F.col("usual_transactions") - mean * mean
    )
    excess = F.greatest(F.log("change_count") - mean, F.lit(0.0))
    return excess * excess / (2 * F.greatest(variance, F.lit(MIN_LOG_SIZE_VARIANCE)))


def _proportion_surprisal(name: str) -> Column:
    """Estimate the surprisal of a proportion using the Chernoff bound on the binomial upper tail."""
    expected = (F.col(f"usual_{name}") + 0.5) / (F.col("usual_change_count") + 1)
    observed = F.col(name) / F.col("change_count")
    complement_term = F.when(
        observed < 1, (1 - observed) * F.log((1 - observed) / (1 - expected))
    ).otherwise(0.0)
    return F.when(
        observed > expected,
        F.col("change_count")
        * (observed * F.log(observed / expected) + complement_term),
    ).otherwise(0.0)


def _hour_surprisal() -> Column:
    shift_txn_count = F.get(
        F.array(*(f"usual_shift_{shift}" for shift in _SHIFTS)), _shift_index()
    )
    return -F.log(
        (shift_txn_count + 1 / len(_SHIFTS)) / (F.col("usual_transactions") + 1)
    )
