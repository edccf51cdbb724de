"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Each distinct text posts the signatures of `lendlake.llm.segments`, and only those that several
texts share go any further. A text spends its allowances on the segments whose lists of other texts
are shortest, which steers it around boilerplate. Its candidates pass two bounds, on sizes and on
parity bits, and are then compared on their words, not on hashes.

Words are split at ASCII white space, with A-Z in lower case. Shingles are told apart by 64-bit
hashes when they are counted and posted.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.corpus import (
    handle,
    with_text_keys,
    lookup_texts,
    with_text_columns,
    wrap_rows,
)
from lendlake.llm.exchange import find_shared_postings
from lendlake.llm.segments import (
    IN_LOWER_BAND,
    IS_DELETION,
    PARITY_WORDS,
    ROLE_BITS,
    Scheme,
)
from lendlake.llm.words import split_batches
from lendlake.plans.graph import connected_components
from lendlake.plans.joins import (
    fan_out_join,
    lookup_join,
    salted_join,
    bloom_filter_rows,
)
from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.staging import staged

# The bounds cost nanoseconds a pair, so a tile of a long list can be large.
_TILE_ROWS = 2048
# How many hubs a text is compared with, before the search for whatever is still unconnected.
_MAX_HUBS = 3


class _InvertedIndex(NamedTuple):
    """`rows` has each input row's text, `texts` the distinct texts that have words.

    In `members`, a text is on a `list` either because it looks the list up or as an entry.
    """

    rows: DataFrame
    texts: DataFrame
    members: DataFrame

    def bounds(self) -> DataFrame:
        return self.texts.select("handle", "size", "parity")


def _compute_signatures(
    scheme: Scheme, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        known = {name: batch[name] for name in ("doc_id", "digest")}
        yield pa.record_batch(known | scheme.describe(batch["text"]))


def _plan_lookups(postings: DataFrame, texts: DataFrame, scheme: Scheme) -> DataFrame:
    """The lists that each text looks up, under the cheapest allowances that a greedy choice finds.

    Allowing a segment 1 costs the other texts with an equal segment. Step 2 adds those that have it
    in a neighbourhood, and those whose segment is in its own. A text gives up as many of its
    dearest steps as it has to spare, a segment's second before its first. Steps that cost nothing
    have no shared posting, and so no row here.
    """
    is_deletion = F.col("is_deletion")
    is_entry = ~F.col("is_below")
    lengths = (
        postings.filter(is_entry)
        .groupBy("key")
        .agg(
            F.count_if(~is_deletion).alias("wholes"),
            F.count_if(is_deletion).alias("deletions"),
        )
    )
    has_neighbours = F.col("number") < scheme.deletion_segments
    steps = F.sequence(1 + is_deletion.cast("int"), 1 + has_neighbours.cast("int"))
    wants_deletions = (F.col("step") == 2) & ~is_deletion
    others = F.col("wholes") - (is_entry & ~is_deletion).cast("int")
    options = (
        salted_join(postings, lengths, ["key"], row_id="handle")
        .withColumn("step", F.explode(steps))
        .select(
            "handle",
            "is_below",
            "step",
            F.when(has_neighbours, F.col("number"))
            .otherwise(F.col("key"))
            .alias("segment"),
            F.xxhash64("key", wants_deletions).alias("list"),
            F.when(wants_deletions, F.col("deletions")).otherwise(others).alias("cost"),
        )
    )

    probe = ["handle", "is_below"]
    in_segment = Window.partitionBy(*probe, "segment").orderBy("step")
    dearest_first = Window.partitionBy(probe).orderBy(
        F.desc("price"), F.desc("step"), "segment"
    )
    return (
        options.join(texts.select("handle", "spare", "spare_below"), "handle")
        .withColumn("price", F.sum("cost").over(in_segment.rangeBetween(0, 0)))
        .withColumn("price", F.max("price").over(in_segment))
        .withColumn("rank", F.dense_rank().over(dearest_first))
        .filter("rank > if(is_below, spare_below, spare) AND cost > 0")
        .select("list", "handle")
    )


def _build_index(docs: DataFrame, scheme: Scheme) -> _InvertedIndex:
    facts = "size bigint, spare bigint, spare_below bigint, parity array<bigint>"
    rows = with_text_keys(docs).mapInArrow(
        partial(_compute_signatures, scheme), f"doc_id bigint, digest string, {facts}"
    )
    rows = staged(rows, "shingle-sets")
    texts = (
        rows.filter("size > 0")
        .groupBy(rows.columns[1:])
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    )
    texts = staged(texts.withColumn("handle", handle()), "texts")

    shingles = texts.agg(F.sum("size")).first()[0] or 0
    expected = 2.5 * shingles * (scheme.of_all - scheme.shared) / scheme.shared
    shared = find_shared_postings(
        with_text_keys(docs), scheme.postings, scheme.posting_type, expected
    )
    postings = staged(shared, "postings").select(
        "key",
        "handle",
        F.shiftright("role", ROLE_BITS).alias("number"),
        (F.col("role").bitwiseAND(IS_DELETION) > 0).alias("is_deletion"),
        (F.col("role").bitwiseAND(IN_LOWER_BAND) > 0).alias("is_below"),
    )
    entries = postings.filter("NOT is_below").select(
        F.xxhash64("key", "is_deletion"), "handle"
    )
    lookups = _plan_lookups(postings, texts, scheme).withColumn("asks", F.lit(True))
    members = lookups.union(entries.withColumn("asks", F.lit(False)))
    return _InvertedIndex(rows, texts, staged(members, "lists"))


def _may_be_similar(scheme: Scheme) -> Column:
    """Whether the sizes and parity bits of a text and an `other` leave that possible."""
    bits = " + ".join(
        f"bit_count(parity[{i}] ^ other_parity[{i}])" for i in range(PARITY_WORDS)
    )
    return F.expr(
        f"greatest({bits}, abs(size - other_size)) * {scheme.of_all + scheme.shared}"
        f" <= (size + other_size) * {scheme.of_all - scheme.shared}"
    )


def _generate_hub_candidates(index: _InvertedIndex, scheme: Scheme) -> DataFrame:
    """Each text with the best few hubs of the lists that it looks up.

    A list's hub is its entry with most copies, which is likely to be the others' original.
    """
    entries = index.members.filter("NOT asks").join(
        index.texts.select("handle", "copies"), "handle"
    )
    hubs = entries.groupBy("list").agg(
        F.expr("max(struct(copies, handle)).handle AS other")
    )
    pairs = salted_join(index.members.filter("asks"), hubs, ["list"], row_id="handle")
    pairs = pairs.filter("handle != other").select("handle", "other").distinct()
    others = index.texts.selectExpr(
        "handle AS other", "size AS other_size", "parity AS other_parity", "copies"
    )
    pairs = lookup_join(pairs.join(index.bounds(), "handle"), others, ["other"])
    best_first = [F.desc("copies"), F.desc("other")]
    return top_n_per_group(
        pairs.filter(_may_be_similar(scheme)), ["handle"], best_first, _MAX_HUBS, "rank"
    )


def _generate_all_candidates(
    members: DataFrame, index: _InvertedIndex, scheme: Scheme
) -> DataFrame:
    """Each asking member with each entry of its list that is no larger and of another `part`."""
    members = staged(members.join(index.bounds(), "handle"), "open-lists")
    entries = members.filter("NOT asks").select(
        "list", "handle", "part", "size", "parity"
    )
    entries = entries.toDF("list", "other", "other_part", "other_size", "other_parity")
    pairs = fan_out_join(
        members.filter("asks"), entries, ["list"], ("handle", "other"), _TILE_ROWS
    )
    is_smaller = "other_size < size OR other_size = size AND other < handle"
    return pairs.filter(f"part != other_part AND ({is_smaller})").filter(
        _may_be_similar(scheme)
    )


def _split_lists_by_component(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Rearrange the lists so that the members of a list's largest component never meet.

    Each list becomes two. On one, the outsiders ask and all entries answer. On the other, the
    largest component asks and only outsiders answer. A list that is one component disappears.
    """
    parts = labels.select(
        handle("node").alias("handle"), handle("component").alias("part")
    )
    members = members.join(parts, "handle", "left").withColumn(
        "part", F.coalesce("part", "handle")
    )
    members = staged(members, "parted-lists")
    is_open = F.expr("count(*) > 1 AND any(is_asked)")
    largest = (
        members.groupBy("list", "part")
        .agg(F.count("*").alias("count"), F.bool_or("asks").alias("is_asked"))
        .groupBy("list")
        .agg(F.when(is_open, F.expr("max(struct(count, part)).part")).alias("main"))
        .dropna()
    )
    is_inside = F.col("part") == F.col("main")
    answers = F.sequence(F.lit(0), (~is_inside).cast("int"))
    sides = F.when(F.col("asks"), F.array(is_inside.cast("int"))).otherwise(answers)
    return (
        salted_join(members, largest, ["list"], row_id="handle")
        .withColumn("side", F.explode(sides))
        .select(F.xxhash64("list", "side").alias("list"), "handle", "asks", "part")
    )


def _compute_shingle_overlap(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=4)
    def shingles(text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(zip(*(words[i:] for i in range(shingle_words)))) or {tuple(words)}

    for batch in batches:
        common, in_either = [], []
        for text, other in zip(batch["own_text"], batch["other_text"]):
            a = shingles(text.as_py())
            b = shingles(other.as_py())
            common.append(len(a & b))
            in_either.append(len(a) + len(b) - common[-1])
        columns = [batch["own_digest"], batch["other_digest"], common, in_either]
        yield pa.record_batch(columns, ["src", "dst", "common", "in_either"])


def _links(candidates: DataFrame, docs: DataFrame, scheme: Scheme) -> DataFrame:
    """The candidates that are similar, as digests `src` and `dst` with their `similarity`."""
    pairs = candidates.selectExpr(
        "least(handle, other) AS own", "greatest(handle, other) AS other"
    )
    pairs = staged(pairs.distinct(), "candidates")
    wanted = pairs.selectExpr("explode(array(own, other)) AS handle").distinct()
    texts = staged(lookup_texts(docs, wanted), "candidate-texts")
    compared = with_text_columns(pairs, texts, "own", "other").mapInArrow(
        partial(_compute_shingle_overlap, scheme.shingle_words),
        "src string, dst string, common bigint, in_either bigint",
    )
    similar = compared.filter(
        F.col("common") * scheme.of_all >= F.col("in_either") * scheme.shared
    )
    return similar.selectExpr("src", "dst", "common / in_either AS similarity")


def _find_duplicate_groups(
    docs: DataFrame, index: _InvertedIndex, scheme: Scheme
) -> DataFrame:
    """For each `digest` that has copies or links, the `leader` of its component: its first text.

    Comparing each text with the hubs of its lists connects most of any large group of near copies,
    in linear time. Every other candidate is then compared too, unless its two texts are connected
    already, so the components are exactly those of all links.
    """
    links = _links(_generate_hub_candidates(index, scheme), docs, scheme)
    labels = staged(connected_components(links), "components")
    rest = _generate_all_candidates(
        _split_lists_by_component(index.members, labels), index, scheme
    )
    links = staged(_links(rest, docs, scheme).select("src", "dst"), "further-links")
    if not links.isEmpty():
        labels = connected_components(links.union(labels))

    placed = index.texts.join(labels.toDF("digest", "component"), "digest", "left")
    placed = placed.filter("copies > 1 OR component IS NOT NULL").selectExpr(
        "digest", "first_id", "coalesce(component, digest) AS component"
    )
    placed = staged(placed, "groups")
    first = F.expr(
        "min(struct(first_id IS NULL AS has_no_id, first_id, digest)) AS leader"
    )
    leaders = placed.groupBy("component").agg(first)
    return salted_join(placed, leaders, ["component"], row_id="digest").select(
        "digest", "leader"
    )


def similarity_components(docs: DataFrame, scheme: Scheme = Scheme()) -> DataFrame:
    """Each row's `doc_id`, `n_shingles`, and `component_id`: the least id that links lead to.

    Two rows link if their sets have at least the scheme's similarity; equal to it is enough. A null
    or blank text has no shingles and links to nothing, and long texts are compared whole. Every row
    gets a result, repeated rows too. Links go by text, so one id can have rows in two components.
    A null id names a component only if that has no other. Other columns are ignored.
    """
    index = _build_index(docs, scheme)
    rows = index.rows.select("doc_id", "digest", "size")
    return salted_join(
        rows, _find_duplicate_groups(docs, index, scheme), ["digest"], "left", "doc_id"
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.first_id, doc_id) AS component_id",
    )


def drop_near_duplicates(docs: DataFrame, scheme: Scheme = Scheme()) -> DataFrame:
    """One row of each of the `similarity_components`, that of least id, with all its columns.

    Rows without words all stay. Rows that a bit set shows to have no duplicate aren't shuffled.
    """
    groups = staged(
        _find_duplicate_groups(docs, _build_index(docs, scheme), scheme), "leaders"
    )
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]").eqNullSafe(True)
    rows = wrap_rows(docs.filter(has_words))
    doubted = bloom_filter_rows(rows, groups, ["digest"])
    firsts = top_n_per_group(
        doubted, ["digest"], [F.asc_nulls_last("doc_id")], 1, "copy_no"
    )
    leaders = firsts.join(
        groups.filter("digest != leader.digest"), "digest", "left_anti"
    )
    unique = bloom_filter_rows(rows, groups, ["digest"], "left_anti")
    return (
        unique.select("row.*")
        .union(leaders.select("row.*"))
        .union(docs.filter(~has_words))
    )


def similar_pairs(
    docs: DataFrame, scheme: Scheme = Scheme()
) -> tuple[DataFrame, DataFrame]:
    """Every link between different texts, and the membership that stands for exact copies.

    A text goes by the least id of its copies. A link is `text_id`, a greater `other_text_id` and
    their `similarity`; a member is `doc_id` and `text_id`. Rows without words are in neither. Links
    can number the square of a group's size, so prefer `similarity_components` where that will do.
    """
    index = _build_index(docs, scheme)
    candidates = _generate_all_candidates(
        index.members.withColumn("part", F.col("handle")), index, scheme
    )
    links = _links(candidates, docs, scheme)
    ids = index.texts.select("digest", "first_id")
    for end in ("src", "dst"):
        links = lookup_join(links, ids.toDF(end, f"{end}_id"), [end])
    members = salted_join(
        index.rows.select("doc_id", "digest"), ids, ["digest"], row_id="doc_id"
    )
    ends = [
        "least(src_id, dst_id) AS text_id",
        "greatest(src_id, dst_id) AS other_text_id",
    ]
    members = members.selectExpr("doc_id", "first_id AS text_id")
    return links.selectExpr(*ends, "similarity"), members
