"""Credit policies: scoring bands and risk tiers maintained manually by analysts.

Rules are matched with a range join, so a policy can be any size. A typical policy of a few dozen
rules is broadcast, which avoids shuffling the applications.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.errors import InvalidInput
from lendlake.plans.sizes import fits_broadcast, shuffle_partitions
from lendlake.schemas import APPLICATION_KEY


def _join_matching_rules(
    df: DataFrame, rules: DataFrame, condition: Column
) -> DataFrame:
    """Left join each row to its matching rules as a `rule` struct, null if none match.

    Factors are a low-cardinality join key. If the rules are too large to broadcast, the join is
    salted by application key and the rules are replicated once per shuffle partition.
    """
    rules = rules.select(F.struct("*").alias("rule"))
    num_salts = 1 if fits_broadcast(rules) else shuffle_partitions(df)
    salted_rules = rules.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    salt_matches = F.pmod(F.hash(*APPLICATION_KEY), F.lit(num_salts)) == F.col("_salt")
    return df.join(salted_rules, salt_matches & condition, "left").drop("_salt")


def _in_range(value: str) -> str:
    lower_check = f"rule.lo IS NULL OR {value} >= rule.lo"
    upper_check = f"rule.hi IS NULL OR {value} < rule.hi"
    return f"({value} IS NOT NULL AND ({lower_check}) AND ({upper_check}))"


@dataclass(frozen=True)
class Policy:
    """A named set of scoring bands and optional risk tiers.

    Ranges are `[lo, hi)` and null means unbounded. If rules overlap, the lowest id takes priority.
    """

    name: str
    bands: DataFrame
    tiers: DataFrame | None = None

    @classmethod
    def load(
        cls, name: str, bands: DataFrame, tiers: DataFrame | None = None
    ) -> Policy:
        """Load the named policy from the policy tables. Tiers aren't required for scoring."""
        matches_policy = F.col("policy") == name
        return cls(
            name,
            bands.filter(matches_policy),
            None if tiers is None else tiers.filter(matches_policy),
        )

    def require_rules(self, applications: DataFrame | None = None) -> None:
        """Raise `InvalidInput` if the policy has no rules, unless `applications` is empty.

        This catches a mistyped name, which would leave every application without a score or tier.
        """
        has_no_rules = self.bands.isEmpty() and (
            self.tiers is None or self.tiers.isEmpty()
        )
        if has_no_rules and (applications is None or not applications.isEmpty()):
            raise InvalidInput(f"The policy tables have no rules for {self.name!r}")

    def best_scores(self) -> DataFrame:
        """Return the minimum score for each `factor` as `best_score`."""
        return self.bands.groupBy("factor").agg(F.min("score").alias("best_score"))

    def with_bands(self, factors: DataFrame) -> DataFrame:
        """Join each band matching a row's `_factor` and its `_value` or `_label`, as `rule`."""
        condition = f"""_factor = rule.factor AND if(
            rule.is_null_default,
            _value IS NULL AND _label IS NULL,
            _label = rule.label OR {_in_range("_value")}
        )"""
        return _join_matching_rules(factors, self.bands, F.expr(condition))

    def with_tiers(self, df: DataFrame, score_col: str) -> DataFrame:
        """Join the name and terms of each tier whose range contains a row's score, as `rule`."""
        matched = _join_matching_rules(df, self.tiers, F.expr(_in_range(score_col)))
        return matched.withColumn(
            "rule", F.col("rule").dropFields("policy", "lo", "hi")
        )


def range_problems(bands: DataFrame, tiers: DataFrame) -> DataFrame:
    """Find gaps and overlaps in the rule ranges for each factor and for the average score.

    Return one row per `policy`, `factor` and interval `[lo, hi)`. `problem` is `gap` or `overlap`.
    """
    infinity = float("inf")
    ranges = (
        bands.filter(~F.col("is_null_default") & F.col("label").isNull())
        .select("policy", "factor", "lo", "hi")
        .union(tiers.select("policy", F.lit("average_risk_score"), "lo", "hi"))
        .na.fill({"lo": -infinity, "hi": infinity})
        .filter(F.col("lo") < F.col("hi"))
    )
    window = Window.partitionBy("policy", "factor").orderBy("lo", "hi")
    previous_max_hi = F.max("hi").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = ranges.withColumns(
        {
            "reached": F.coalesce(previous_max_hi, F.lit(-infinity)),
            "end": F.when(F.lead("lo").over(window).isNull(), infinity),
        }
    )
    candidates = """inline(array(
        struct('gap' AS problem, reached AS lo, lo AS hi),
        struct('overlap' AS problem, lo, least(hi, reached) AS hi),
        struct('gap' AS problem, greatest(hi, reached) AS lo, end AS hi)
    ))"""
    return coverage.selectExpr("policy", "factor", candidates).filter("lo < hi")
