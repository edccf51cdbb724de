"""Join strategies for skewed keys.

Join keys must have the same types on both sides. Lookup columns follow the left side's columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.text import quoted
from lendlake.plans.sizes import fits_broadcast, shuffle_partitions, spread
from lendlake.plans.staging import staged

_KEY = "_whole_key"
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_LINES = "_line_count"

# Sampling selects the most frequent keys for salting. It does not affect the join result.
_SAMPLE_FRACTION = 0.01
_SALTED_KEYS = 100

# The Bloom filter in `prefilter_by_keys` is capped at 2^21 64-bit words, regardless of data size.
_FILTER_WORD_BITS = 21


def _join(rows: DataFrame, lookup: DataFrame, on: list[str], how: str) -> DataFrame:
    joined = rows.join(lookup, on, how)
    columns = dict.fromkeys(rows.columns + joined.columns)
    return joined.selectExpr(
        *(quoted(name) for name in columns if name not in (_KEY_HASH, _SALT))
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join rows to a per-key aggregate while allowing Spark's skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    a shuffle. An aggregate on the join keys doesn't, because its partitioning is reused, so all
    rows of a hot key end up in one task. Adding a key hash to the join keys forces a separate
    shuffle of the small side and lets the sort compare an integer first.

    No broadcast hint is set: Spark broadcasts the lookup if it is small enough.
    """
    rows, lookup = (
        df.withColumn(_KEY_HASH, F.xxhash64(*keys)) for df in (rows, lookup)
    )
    return _join(rows, lookup, [_KEY_HASH, *keys], how)


def estimate_key_counts(
    lines: DataFrame, keys: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Return every distinct `group` and estimated row counts for frequent keys, in one scan.

    `group` is a subset of `keys`. Unsampled rows count as 0, with their other key columns null.
    """
    masked = (
        F.when(F.col("_sampled"), F.col(key)).alias(key)
        for key in keys
        if key not in group
    )
    return (
        lines.select(*keys, (F.rand(0) < _SAMPLE_FRACTION).alias("_sampled"))
        .groupBy(*group, *masked)
        .agg((F.count_if("_sampled") / _SAMPLE_FRACTION).alias(_LINES))
    )


def salted_join(
    lines: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_id: str = "seq",
    sampled_from: DataFrame | None = None,
    wide: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Equi-join a stored table to a lookup, salting hot keys to distribute them across tasks.

    A small lookup is broadcast, which avoids shuffling `lines`. Otherwise the key columns are
    sampled for hot keys. Their rows are salted by `row_id`, or by partition ID if that column is
    missing, and their lookup rows are replicated once per salt. This costs a second, narrow scan,
    so if `lines` is derived, pass its stored source as `sampled_from`.
    Passing precomputed `counts`, such as those from `estimate_key_counts`, skips that scan.
    If `wide` is set, `spread` repartitions `lines` in proportion to its source table size.
    """
    if fits_broadcast(lookup):
        return _join(lines, lookup, list(keys), how)

    lines, lookup = (
        df.withColumn(_KEY_HASH, F.xxhash64(*keys)) for df in (lines, lookup)
    )
    if counts is None:
        source_keys = (lines if sampled_from is None else sampled_from).select(*keys)
        key_counts = (
            source_keys.sample(_SAMPLE_FRACTION, 0).groupBy(F.xxhash64(*keys)).count()
        )
    else:
        sample_count = F.round(F.col(_LINES) * _SAMPLE_FRACTION).cast("bigint")
        key_counts = counts.select(F.xxhash64(*keys), sample_count.alias("count"))
    top_keys = (
        key_counts.filter("count > 1").orderBy(F.desc("count")).take(_SALTED_KEYS)
    )

    # Use one salt per sampled row, up to several per partition, since salts can hash to the same one.
    max_salts = 8 * shuffle_partitions(lines)
    hot_keys = {key_hash: min(count, max_salts) for key_hash, count in top_keys} or {
        0: 1
    }
    salt_map = (
        "map("
        + ", ".join(f"{key_hash}L, {n}" for key_hash, n in hot_keys.items())
        + ")"
    )
    num_salts = F.when(
        F.col(_KEY_HASH).isin(*hot_keys), F.expr(f"{salt_map}[{_KEY_HASH}]")
    ).otherwise(1)
    # Both salt sources are deterministic across task retries.
    salt_source = F.hash(row_id) if row_id in lines.columns else F.spark_partition_id()
    lines = lines.withColumn(_SALT, F.pmod(salt_source, num_salts))
    exploded_salts = F.explode(F.sequence(F.lit(0), F.col(_SALT) - 1))
    lookup = lookup.withColumn(_SALT, num_salts).withColumn(_SALT, exploded_salts)
    on = [_KEY_HASH, _SALT, *keys]
    return _join(spread(lines, on) if wide else lines, lookup, on, how)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    row_ids: tuple[str, str],
    tile_size: int = 32,
    left_source: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, distributing each key's output across tasks.

    AQE detects skew from input sizes, so it misses keys that are skewed only in the join output.
    Each key's cross product is split into tiles of about `tile_size` rows per side by hashing that
    side's column in `row_ids`, and the tiles are distributed across all tasks. The key columns are
    scanned more than once. If the left side is expensive to compute, pass its stored source as
    `left_source`, with one row per left row ID.
    """
    left_source = left if left_source is None else left_source
    tagged_keys = left_source.select(*keys, F.lit(True).alias("is_left"))
    tagged_keys = tagged_keys.union(right.select(*keys, F.lit(False)))
    grids = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / tile_size).alias("_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_size).alias("_columns"),
    )
    grids = grids.filter("_rows * _columns > 1")
    if grids.isEmpty():
        return left.join(right, list(keys))

    grids, on = staged(grids, "grids"), [*keys, "_rows", "_columns"]

    def assign_tiles(
        df: DataFrame, source: DataFrame, row_id: str, hash_col: str, explode_col: str
    ) -> DataFrame:
        return (
            salted_join(df, grids, keys, "left", row_id, source)
            .withColumn(
                hash_col, F.pmod(F.xxhash64(row_id), F.coalesce(hash_col, F.lit(1)))
            )
            .withColumn(
                explode_col,
                F.explode(F.sequence(F.lit(0), F.coalesce(explode_col, F.lit(1)) - 1)),
            )
            # An explicit partition count stops AQE from coalescing small partitions.
            .repartition(shuffle_partitions(df), *on)
        )

    left = assign_tiles(left, left_source, row_ids[0], "_rows", "_columns")
    right = assign_tiles(right, right, row_ids[1], "_columns", "_rows")
    return left.join(right, on).drop("_rows", "_columns")


def bloom_filter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key may be in `keys_df`, without shuffling `rows`.

    The keys are hashed into a broadcast Bloom filter of bounded size. There are no false negatives,
    but false positives increase with the key count. `how="left_anti"` returns the definite
    non-matches. `how="left"` returns all rows, with null in the added `_bits` column for those.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.col("_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, how)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Bloom-filter `df` by the keys in `keys_df`, unless `df` is too small to benefit.

    The subsequent exact join then shuffles roughly as much data as `keys_df` holds.
    """
    return (
        df if fits_broadcast(df.select(*keys)) else bloom_filter_rows(df, keys_df, keys)
    )


def prefilter_multivalued_keys(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    distinct_df: DataFrame | None = None,
) -> DataFrame:
    """Prefilter rows by the keys that have more than one distinct value in `value_col`.

    Pass the distinct keys and values as `distinct_df` to avoid an extra scan of `rows`.
    """
    values = rows if distinct_df is None else distinct_df
    groups = values.groupBy(*keys).agg(
        (F.min(value_col) < F.max(value_col)).alias("_is_mixed")
    )
    return prefilter_by_keys(rows, groups.filter("_is_mixed"), keys)


def _unmatched_counts(
    lines: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows for each key missing from `other_df`. As in a join, null keys never match."""
    keys_not_null = reduce(and_, (F.col(key).isNotNull() for key in keys))
    return (
        lines.select(*keys, F.lit(False).alias("_matched"))
        .union(other_df.filter(keys_not_null).select(*keys, F.lit(True)))
        .groupBy(*keys)
        .agg(F.count("*").alias(_LINES), F.bool_or("_matched").alias("_matched"))
        .filter("NOT _matched")
        .drop("_matched")
    )


def anti_join_keys(
    lines: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an exact anti-join on a wide, stored table, shuffling keys instead of full rows.

    Rows that a Bloom filter identifies as definite non-matches are not shuffled. The rest are
    checked using only their keys, and false positives are retained in the same scan. They are
    read again only if their keys are too large to broadcast.
    """
    if fits_broadcast(excluded):
        return _join(lines, excluded, list(keys), "left_anti")

    # Struct equality is null-safe per field, so rows with a null key column are also retained.
    key_struct = F.struct(*keys).alias(_KEY)
    false_positives = _unmatched_counts(
        bloom_filter_rows(lines, excluded, keys), excluded, keys
    )
    false_positives = staged(false_positives.select(key_struct, _LINES), "spared-keys")
    keyed = lines.select("*", key_struct)
    if fits_broadcast(false_positives):
        flagged = bloom_filter_rows(keyed, excluded, keys, "left").join(
            false_positives, _KEY, "left"
        )
        is_bloom_miss = F.col("_bits").isNull()
        is_false_positive = F.col(_LINES).isNotNull()
        return flagged.filter(is_bloom_miss | is_false_positive).select(
            *map(quoted, lines.columns)
        )

    false_positive_rows = sparse_join(
        keyed, false_positives.drop(_LINES), [_KEY], "left_semi", false_positives
    ).drop(_KEY)
    return bloom_filter_rows(lines, excluded, keys, "left_anti").union(
        false_positive_rows
    )


def sparse_join(
    lines: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, semi or left `salted_join`, shuffling only rows that pass a Bloom filter."""
    if fits_broadcast(lookup):
        return _join(lines, lookup, list(keys), how)

    joined = salted_join(
        bloom_filter_rows(lines, lookup, keys), lookup, keys, how, counts=counts
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        bloom_filter_rows(lines, lookup, keys, "left_anti"), allowMissingColumns=True
    )
