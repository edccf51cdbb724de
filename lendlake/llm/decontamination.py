"""Find benchmark passages in documents with a prefix-filtered join, in DataFrame operations only.

An item is cut into windows of consecutive words, and a window is a set of positioned shingles.
A changed word spoils at most `shingle_words` of them, so an occurrence with up to e changed words
keeps one of any `e * shingle_words + 1`. Only that many are joined: the window's prefix, once its
shingles are ordered by their rarity in the corpus. A shingle's place in its window says where the
window must lie in the document, and there the words are compared.

The corpus is scanned once to count shingles and once to find them. Neither scan shuffles a text,
and only a bit set of bounded size is broadcast, so the benchmark may have any size.
"""

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.corpus import digest, select_id_and_text, wrap_rows
from lendlake.plans.barriers import with_computed_once
from lendlake.plans.joins import lookup_join, salted_join, bloom_filter_rows
from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.staging import staged

# A word is a run of ASCII letters and digits and of any characters beyond ASCII.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"

# Equal rows have equal results, so a row is known by its id and text together.
_ROW_KEY_COLUMN = "row_key"


class MatchConfig(NamedTuple):
    """What counts as an occurrence of a window.

    An item of fewer than `window_words` words is one window. Up to `max_changed_words` of a
    window's words may differ, but never so many that they could spoil all its shingles.
    """

    window_words: int = 10
    shingle_words: int = 3
    max_changed_words: int = 0


def _words(text: str = "text") -> Column:
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def _row_key(text_digest: Column | str) -> Column:
    return F.concat_ws(":", text_digest, "doc_id")


def _extract_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct `window`, an array of words, with each `item_id` that has it."""
    items = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    items = with_computed_once(items, words=_words()).filter("size(words) > 0")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    return (
        items.select("item_id", "words", F.explode(starts).alias("start"))
        .select(
            "item_id", F.slice("words", "start", F.lit(window_words)).alias("window")
        )
        .distinct()
    )


def _hash_window_shingles(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Each window's hashed `shingle` at each `offset`, and the `tolerance` of changed words."""
    width = F.least(F.size("window"), F.lit(matching.shingle_words))
    last_offset = F.size("window") - width
    tolerance = F.least(F.floor(last_offset / width), F.lit(matching.max_changed_words))
    placed = (
        windows.select("window")
        .distinct()
        .select(
            "window",
            width.alias("width"),
            tolerance.alias("tolerance"),
            F.explode(F.sequence(F.lit(0), last_offset)).alias("offset"),
        )
    )
    return placed.withColumn(
        "shingle", F.expr("xxhash64(slice(window, offset + 1, width))")
    )


def _hash_document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """The hashed `shingle` of each width `at` each word. `words` isn't copied until it is used."""
    split = with_computed_once(
        docs, words=_words(), **{_ROW_KEY_COLUMN: _row_key(digest())}
    )
    return (
        split.select(
            _ROW_KEY_COLUMN,
            "words",
            F.explode(F.lit(widths).cast("array<int>")).alias("width"),
        )
        .filter("size(words) >= width")
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS at")
        .withColumn("shingle", F.expr("xxhash64(slice(words, at + 1, width))"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, in_docs: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The rarest shingles of each window, less those that the corpus doesn't have at all."""
    likely = bloom_filter_rows(in_docs.select("shingle"), shingles, ["shingle"])
    frequencies = likely.groupBy("shingle").count()
    rarest = top_n_per_group(
        lookup_join(shingles, frequencies, ["shingle"], "left"),
        ["window"],
        [F.asc_nulls_first("count"), "offset"],
        matching.max_changed_words * matching.shingle_words + 1,
        "rank",
    )
    needed = rarest.filter("rank <= tolerance * width + 1 AND count IS NOT NULL")
    return needed.select("shingle", "window", "offset", "tolerance")


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Each row's occurrences of a `window`, with the words before them as `start`."""
    shingles = staged(_hash_window_shingles(windows, matching), "shingles")
    widths = sorted(width for (width,) in shingles.select("width").distinct().collect())
    in_docs = _hash_document_shingles(docs, widths)
    prefixes = staged(_select_prefix_shingles(shingles, in_docs, matching), "prefixes")

    # A candidate takes along just the words that a window around it could cover.
    reach = matching.window_words - 1
    nearby_start = F.greatest(F.col("at") - reach, F.lit(0))
    candidates = bloom_filter_rows(in_docs, prefixes, ["shingle"]).select(
        _ROW_KEY_COLUMN,
        "shingle",
        "at",
        F.size("words").alias("n_words"),
        nearby_start.alias("nearby_start"),
        F.slice("words", nearby_start + 1, F.lit(2 * reach + 1)).alias("nearby"),
    )
    start, length = F.col("start"), F.size("window")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    found = F.slice("nearby", start - F.col("nearby_start") + 1, length)
    changed = F.filter(
        F.zip_with(found, "window", lambda a, b: a != b), lambda differs: differs
    )
    return (
        salted_join(
            staged(candidates, "candidates"),
            prefixes,
            ["shingle"],
            row_id=_ROW_KEY_COLUMN,
        )
        .withColumn("start", F.col("at") - F.col("offset"))
        .filter(F.when(in_bounds, F.size(changed) <= F.col("tolerance")))
        .select(_ROW_KEY_COLUMN, "start", "window")
    )


def _merge_spans(spans: Column) -> Column:
    """Spans in order, with those that touch or overlap joined."""

    def add(merged: Column, span: Column) -> Column:
        last = F.try_element_at(merged, F.lit(-1))
        longer = last.withField("end", F.greatest(last["end"], span["end"]))
        extended = F.array_append(F.slice(merged, F.lit(1), F.size(merged) - 1), longer)
        touches = span["start"] <= last["end"]
        return F.when(touches, extended).otherwise(F.array_append(merged, span))

    none = F.array().cast("array<struct<start int, end int>>")
    return F.aggregate(F.sort_array(spans), none, add)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """For each row, what it shares with the `text` of a benchmark's items.

    The result has `doc_id`, `n_words`, the `spans` of words (from 0, end excluded) that lie in an
    occurrence of a window, their total `n_hit`, and the sorted `item_ids` of those windows. Words
    are compared with A-Z in lower case.

    A null or empty text has no words, as a document or as an item; long ones are searched whole.
    Every row gets a result, repeated rows and null ids too. A repeated item is listed once, and
    one without an id hits words but isn't listed. Other columns are ignored.
    """
    docs = select_id_and_text(docs)
    windows = staged(_extract_item_windows(benchmark, matching.window_words), "windows")
    occurrences = staged(_find_occurrences(docs, windows, matching), "occurrences")
    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    hits = (
        salted_join(occurrences, windows, ["window"], row_id=_ROW_KEY_COLUMN)
        .groupBy(_ROW_KEY_COLUMN)
        .agg(
            _merge_spans(F.collect_set(span)).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    counted = docs.select(
        "doc_id",
        _row_key(digest()).alias(_ROW_KEY_COLUMN),
        F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]
    )
    return lookup_join(counted, hits, [_ROW_KEY_COLUMN], "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows in which `benchmark_overlap` hits no word, with all their columns.

    Rows that a bit set clears aren't shuffled.
    """
    windows = staged(_extract_item_windows(benchmark, matching.window_words), "windows")
    hit = staged(
        _find_occurrences(select_id_and_text(docs), windows, matching)
        .select(_ROW_KEY_COLUMN)
        .distinct(),
        "hit",
    )
    rows = wrap_rows(docs).withColumn(_ROW_KEY_COLUMN, _row_key("digest"))
    doubted = lookup_join(
        bloom_filter_rows(rows, hit, [_ROW_KEY_COLUMN]),
        hit,
        [_ROW_KEY_COLUMN],
        "left_anti",
    )
    return (
        bloom_filter_rows(rows, hit, [_ROW_KEY_COLUMN], "left_anti")
        .union(doubted)
        .select("row.*")
    )
