"""Detect links between applicants that scoring each application in isolation would miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import is_non_empty
from lendlake.plans.graph import connected_components, strong_components
from lendlake.plans.joins import lookup_join, salted_join
from lendlake.plans.staging import staged

TRANSFER_PREFIX = "TRANSFER TO "


def linked_applicant_groups(rows: DataFrame) -> DataFrame:
    """Group customers who share a bank account or login, directly or transitively."""
    account_usage = rows.filter(is_non_empty("email")).select(
        F.lower("email").alias("holder_email"), "account_number", "login_id"
    )
    account_usage = staged(account_usage.distinct(), "account-uses")
    identifier_key = ["kind", "identifier"]
    identifiers = account_usage.unpivot(
        "holder_email", ["account_number", "login_id"], *identifier_key
    ).filter(is_non_empty("identifier"))
    # Link all users of an identifier to one representative to avoid generating all pairwise edges.
    representatives = identifiers.groupBy(identifier_key).agg(
        F.min("holder_email").alias("dst")
    )
    edges = lookup_join(identifiers, representatives, identifier_key).selectExpr(
        "holder_email AS src", "dst"
    )
    components = connected_components(edges.filter("src != dst"))

    holders = (
        account_usage.select("holder_email")
        .distinct()
        .join(
            components.withColumnRenamed("node", "holder_email"), "holder_email", "left"
        )
        .withColumn("component", F.coalesce("component", "holder_email"))
    )
    groups = holders.groupBy("component").agg(
        F.min("holder_email").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(holders, groups, ["component"]).drop("component")


def circular_transfer_groups(transactions: DataFrame) -> DataFrame:
    """Find accounts in transfer cycles, which inflate each account's apparent revenue."""
    receiver = F.substr("description", F.lit(len(TRANSFER_PREFIX) + 1))
    is_transfer = F.col("description").startswith(TRANSFER_PREFIX) & (
        F.col("withdrawals") > 0
    )
    transfers = staged(
        transactions.filter(is_transfer)
        .groupBy(F.col("account_number").alias("src"), receiver.alias("dst"), "email")
        .agg(F.sum("withdrawals").alias("sent"))
        .filter("src != '' AND src != dst"),
        "transfers",
    )
    components = staged(strong_components(transfers), "circles")
    cycle_edges = transfers
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = components.toDF(endpoint, f"{endpoint}_circle")
        cycle_edges = salted_join(
            cycle_edges,
            lookup,
            [endpoint],
            row_id=other_endpoint,
            sampled_from=transfers,
        )
    cycle_edges = cycle_edges.filter("src_circle = dst_circle").withColumnRenamed(
        "src_circle", "component"
    )

    component_stats = cycle_edges.groupBy("component").agg(
        F.min("src").alias("circle_id"),
        F.count_distinct("src").alias("circle_size"),
        F.count_distinct(F.nullif(F.lower("email"), F.lit(""))).alias("holder_count"),
    )
    account_totals = cycle_edges.groupBy("component", "src").agg(
        F.sum("sent").alias("sent_in_circle")
    )
    return lookup_join(account_totals, component_stats, ["component"]).selectExpr(
        "src AS account_number",
        "circle_id",
        "circle_size",
        "holder_count",
        "sent_in_circle",
    )
