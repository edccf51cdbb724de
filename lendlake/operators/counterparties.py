"""Analyze an applicant's payers and payees. Operators take typed rows unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.money import positive_or_null, safe_divide, total
from lendlake.functions.text import counterparty
from lendlake.plans.joins import lookup_join
from lendlake.plans.ordering import top_n_per_group
from lendlake.schemas import APPLICATION_KEY

# Inclusive range of days between consecutive payments for each cadence.
CADENCES = {"weekly": (6, 8), "biweekly": (13, 15), "monthly": (28, 33)}
MIN_PAYMENT_DATES = 4
MIN_CADENCE_MATCH_SHARE = 0.75


def _with_counterparty(rows: DataFrame) -> DataFrame:
    return rows.withColumn("counterparty", counterparty("description"))


def recurring_payments(typed: DataFrame) -> DataFrame:
    """Find the counterparties that an account pays weekly, biweekly or monthly."""
    payee_key = [*APPLICATION_KEY, "account_number", "counterparty"]
    payee_window = Window.partitionBy(payee_key).orderBy("date")
    match_counts = {
        name: F.count_if(F.col("gap").between(*bounds))
        for name, bounds in CADENCES.items()
    }
    min_matches = F.count("gap") * MIN_CADENCE_MATCH_SHARE
    cadence = F.coalesce(
        *(F.when(count >= min_matches, name) for name, count in match_counts.items())
    )
    # There is one amount per payment day, so the collected list is bounded by the date range.
    lower_median = F.expr("sort_array(collect_list(amount))[int((count(*) - 1) div 2)]")
    return (
        _with_counterparty(typed.filter(F.col("withdrawals") > 0))
        .groupBy(*payee_key, "date")
        .agg(F.max("withdrawals").alias("amount"))
        .withColumn("gap", F.datediff("date", F.lag("date").over(payee_window)))
        .groupBy(payee_key)
        .agg(
            F.when(F.col("counterparty") != "", cadence).alias("cadence"),
            F.count("*").alias("payment_days"),
            lower_median.alias("typical_amount"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(
            (F.col("payment_days") >= MIN_PAYMENT_DATES) & F.col("cadence").isNotNull()
        )
    )


def revenue_concentration(typed: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each application's top payers and the Herfindahl index over all of its payers."""
    payers = (
        _with_counterparty(typed.filter(F.col("deposits") > 0))
        .groupBy(*APPLICATION_KEY, "counterparty")
        .agg(F.sum("deposits").alias("revenue"))
    )
    totals = payers.groupBy(APPLICATION_KEY).agg(
        F.sum("revenue").alias("all_revenue"),
        (F.sum(F.pow("revenue", 2)) / F.pow(F.sum("revenue"), 2)).alias(
            "concentration"
        ),
        F.count("*").alias("payer_count"),
    )
    top_payers = top_n_per_group(
        payers, APPLICATION_KEY, [F.desc("revenue"), "counterparty"], top_n, "rank"
    )
    return top_payers.join(totals, APPLICATION_KEY).select(
        *APPLICATION_KEY,
        "rank",
        "counterparty",
        "revenue",
        safe_divide(F.col("revenue"), F.col("all_revenue")).alias("share"),
        "concentration",
        "payer_count",
    )


def revenue_net_of_transfers(typed: DataFrame) -> DataFrame:
    """Compute revenue excluding internal transfers between an applicant's accounts.

    A deposit is an internal transfer if another of the accounts paid out that amount on the same
    day or the day before. No pairwise join is needed: if any paying account differs from the
    deposit's, then the minimum or maximum paying account number does too.
    """
    account = F.col("account_number")
    transfer_key = [*APPLICATION_KEY, "amount", "date"]
    withdrawals = (
        typed.filter((F.col("withdrawals") > 0) & (account != ""))
        .withColumn("date", F.explode(F.array("date", F.date_add("date", 1))))
        .withColumnRenamed("withdrawals", "amount")
        .groupBy(transfer_key)
        .agg(
            F.min(account).alias("least_payer"), F.max(account).alias("greatest_payer")
        )
    )
    # Collapse non-deposits to one row per application, so applications without revenue are kept.
    is_deposit = F.col("deposits") > 0
    deposits = (
        typed.withColumns(
            {
                name: F.when(is_deposit, F.col(name))
                for name in ("date", "account_number")
            }
        )
        .withColumn("amount", positive_or_null("deposits"))
        .groupBy(*transfer_key, account)
        .agg(F.count("*").alias("copies"), F.sum("amount").alias("received"))
    )
    is_internal = (account != "") & (
        (account != F.col("least_payer")) | (account != F.col("greatest_payer"))
    )
    return (
        lookup_join(deposits, withdrawals, transfer_key, "left")
        .groupBy(APPLICATION_KEY)
        .agg(
            total("received").alias("revenue_total"),
            total("copies", is_internal).alias("internal_count"),
            total("received", is_internal).alias("internal_total"),
        )
        .withColumn("net_revenue", F.col("revenue_total") - F.col("internal_total"))
    )


def frequent_counterparties(rows: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return counterparties found in at least `min_share` of raw or typed rows with a description.

    Counts are exact. Map-side aggregation collapses the hot keys, so they do not cause skew.
    """
    non_empty_count = F.count_if(F.col("counterparty") != "").alias("estimated_rows")
    counts = _with_counterparty(rows).groupBy("counterparty").agg(non_empty_count)
    row_count = F.col("estimated_rows")
    return counts.withColumn(
        "total_rows", counts.agg(F.sum(row_count)).scalar()
    ).filter((row_count > 0) & (row_count >= F.col("total_rows") * min_share))
