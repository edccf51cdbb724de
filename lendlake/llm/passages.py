"""Find and remove passages that are exact or near duplicates of text in an earlier document.

The search uses seed-chain-align. Seeds are the minimizers of a text's word k-mers. A seed shared by
several texts is joined to its first occurrence in the corpus, so a passage in n documents produces
n anchors per seed rather than n squared. The anchors of each text pair are chained, and only the
words around a chain are fetched and aligned (`lendlake.llm.chaining`).

A duplicate made up of short phrases that each first occur in a different text has no chain to its
true source. A second pass handles this case, using seeds of the minimum passage length around only
the anchors that are not yet covered by a passage.

These two passes resolve most duplicates cheaply. The final pass uses every k-mer as a seed and
compares the remaining spans with all earlier candidate sources (`lendlake.llm.seed_pairs`).

Words are split on ASCII whitespace, lowercased (A-Z only) and compared by hash.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendlake.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    bounds_to_row_indices,
    run_bounds,
)
from lendlake.llm.chaining import align, find_collinear_chains
from lendlake.llm.corpus import with_text_keys
from lendlake.llm.exchange import key_bits, find_shared_postings
from lendlake.llm.seed_pairs import (
    SOURCE_KEY_SCHEMA,
    SPAN_SCHEMA,
    WORD_HASH_DTYPE,
    PassageRule,
    find_duplicate_passages,
    offers,
    stretches,
)
from lendlake.llm.shared_seeds import assign_blocks, mark_shared_seeds
from lendlake.llm.words import rolling_hashes, split_batches, split_words
from lendlake.plans.joins import salted_join, bloom_filter_rows
from lendlake.plans.ordering import top_n_per_group
from lendlake.plans.sizes import shuffle_partitions
from lendlake.plans.staging import staged

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_MINIMIZER_DTYPE = np.dtype([("key", "i8"), ("at", "i4")])
_SEED_DTYPE = np.dtype([("key", "i8"), ("handle", "i8"), ("at", "i4")])
# Probes with the same seed-pair key are salted into groups of about this size.
_PROBES_PER_GROUP = 500
# The full set of k-mers is several times larger than its text. Above this corpus size, k-mers are
# shuffled in sequential parts so that only one part is on disk at a time.
_ONE_PART_BYTES = 32 << 20
_PARTS = 3

_PAIR_FIELDS = {"handle": pa.int64(), "source": pa.int64(), "source_doc_id": pa.int64()}
_SPAN_FIELDS = dict.fromkeys(["start", "end", "source_start", "source_end"], pa.int32())
_CHAIN_SCHEMA = pa.schema(
    _PAIR_FIELDS | dict.fromkeys(["handle_at", "source_at"], pa.list_(pa.int32()))
)
_ALIGNMENT_SCHEMA = pa.schema(_PAIR_FIELDS | _SPAN_FIELDS | {"identity": pa.float64()})
_PASSAGE_TYPE = pa.struct(
    {"source_doc_id": pa.int64()} | _SPAN_FIELDS | {"identity": pa.float64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "shares_passage": pa.bool_(),
        "n_removed_words": pa.int64(),
        "passages": pa.list_(_PASSAGE_TYPE),
        "text": pa.string(),
    }
)


class SearchConfig(NamedTuple):
    """Thresholds and seeding parameters for the duplicate passage search.

    A passage has at least `min_words` words and an alignment identity of at least `min_identity`.
    It starts and ends with `sure_words` exactly matching words, and has such a run every `max_gap`
    words. The first pass selects as a seed the lowest-hash k-mer (k = `seed_words`) of every
    `window` consecutive k-mers. The final pass uses every run of `sure_words` words as a seed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    window: int = 12
    max_gap: int = 50

    @property
    def reach(self) -> int:
        """Maximum number of words that an alignment extends beyond its chain."""
        return self.min_words + self.window + self.seed_words

    @property
    def sure_words(self) -> int:
        """Length in words of an exact match that every passage contains, wherever its edits are."""
        n_runs = (1 - self.min_identity) * self.min_words + 1
        longest_run = math.ceil(round(self.min_identity * self.min_words / n_runs, 9))
        return max(min(longest_run, self.seed_words), 1)


def _reduce_sliding_window(
    operation: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Compute a sliding minimum or maximum over `width` values by repeatedly doubling the window."""
    current_width = 1
    while step := min(current_width, width - current_width):
        values = operation(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _required_seed_mask(
    seeds: np.ndarray, text_indices: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask that downsamples runs of identical seeds, keeping at least one per window.

    Repetitive text would otherwise emit the same seed at every word.
    """
    step, positions = max(window // 2, 1), seeds["at"]
    is_repeat = (
        (np.diff(seeds["key"]) == 0)
        & (np.diff(text_indices) == 0)
        & (np.diff(positions) <= step)
    )
    is_required = np.ones(len(seeds), bool)
    is_required[1:-1] = ~(is_repeat[:-1] & is_repeat[1:]) | (
        np.diff(positions // step)[:-1] > 0
    )
    return is_required


def _compute_minimizers(
    search: SearchConfig, words: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Return packed minimizers for each row of word hashes. Texts under `min_words` have none."""
    lengths = np.diff(bounds)
    kmer_counts = np.where(
        lengths >= search.min_words, lengths - search.seed_words + 1, 0
    )
    # Positions outside a text hash to 0, so a window that crosses a text boundary selects no k-mer.
    hashes = np.zeros(len(words) + 1, np.uint64)
    kmers = rolling_hashes(words, search.seed_words)
    hashes[: len(kmers)] = kmers
    hashes[concat_ranges(bounds[:-1] + kmer_counts, lengths - kmer_counts)] = 0
    window_minima = _reduce_sliding_window(
        np.minimum, np.pad(hashes, search.window - 1), search.window
    )
    is_minimizer = hashes == _reduce_sliding_window(
        np.maximum, window_minima, search.window
    )
    positions = np.flatnonzero(is_minimizer & (hashes > 0))

    seeds = np.empty(len(positions), _MINIMIZER_DTYPE)
    text_indices = bounds_to_row_indices(np.searchsorted(positions, bounds))
    seeds["key"], seeds["at"] = (
        hashes[positions].view(np.int64),
        positions - bounds[text_indices],
    )
    required_indices = np.flatnonzero(
        _required_seed_mask(seeds, text_indices, search.window)
    )
    return to_binary_array(
        seeds.take(required_indices),
        np.searchsorted(positions[required_indices], bounds),
    )


def _find_shared_minimizers(words: DataFrame, expected: float) -> DataFrame:
    """Return one row per occurrence of the staged `minimizers` shared by multiple texts."""

    def build_postings(batch: pa.RecordBatch) -> np.ndarray:
        data, bounds = flatten_bytes(batch["text"])
        minimizers = data.view(_MINIMIZER_DTYPE)
        seeds = np.empty(len(minimizers), _SEED_DTYPE)
        seeds["key"], seeds["at"] = minimizers["key"], minimizers["at"]
        seeds["handle"] = (
            batch["handle"].to_numpy().repeat(np.diff(bounds) // minimizers.itemsize)
        )
        return seeds

    texts = words.selectExpr("handle", "minimizers AS text")
    return find_shared_postings(
        texts, build_postings, _SEED_DTYPE, expected, has_copies=False
    )


def _find_anchors(seeds: DataFrame) -> DataFrame:
    """Return the staged seeds that occur in an earlier text, with the first occurrence as `source`."""
    first_occurrence = F.expr(
        "min(struct(first_id IS NULL, first_id, handle, at)) AS first"
    )
    return (
        salted_join(
            seeds, seeds.groupBy("key").agg(first_occurrence), ["key"], row_id="handle"
        )
        .where("handle != first.handle")
        .selectExpr(
            "* EXCEPT (first, first_id)",
            "first.handle AS source",
            "first.first_id AS source_doc_id",
            "first.at AS source_at",
        )
    )


def _build_chains(anchors: DataFrame, max_gap: int, min_span: int) -> DataFrame:
    """Build collinear chains of anchors that span at least `min_span` words.

    A text has at most one anchor per word.
    """

    def chain_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = []
            for pair, packed_points in zip(
                batch.select(_PAIR_FIELDS).to_pylist(), batch["places"]
            ):
                points = [
                    divmod(packed, 1 << 32)
                    for packed in packed_points.values.to_numpy().tolist()
                ]
                for xs, ys in (
                    zip(*chain) for chain in find_collinear_chains(points, max_gap)
                ):
                    if xs[-1] - xs[0] >= min_span:
                        chains.append(pair | {"handle_at": xs, "source_at": ys})
            yield pa.RecordBatch.from_pylist(chains, _CHAIN_SCHEMA)

    pairs = anchors.groupBy(*_PAIR_FIELDS).agg(
        F.expr(
            "sort_array(collect_list(shiftleft(bigint(at), 32) + source_at)) AS places"
        ),
        F.expr("max(at) - min(at) AS span"),
    )
    chains = pairs.where(F.col("span") >= min_span).mapInArrow(
        chain_anchors, from_arrow_schema(_CHAIN_SCHEMA)
    )
    return staged(chains, "chains")


def _with_word_hashes(
    docs: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    """Add `minimizers` and `words`. Word hashes are fixed-width so that SQL can slice any range."""

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = split_words(batch["text"])
            hashes = words.hashes()
            yield (
                batch.select(["handle", "digest"])
                .append_column(
                    "words",
                    to_binary_array(hashes.astype(WORD_HASH_DTYPE), words.bounds),
                )
                .append_column(
                    "minimizers", _compute_minimizers(search, hashes, words.bounds)
                )
            )

    schema = "handle bigint, digest string, words binary, minimizers binary"
    hashed = with_text_keys(docs).mapInArrow(hash_words, schema)
    deduplicated = top_n_per_group(hashed, ["handle"], ["digest"], 1, "copy_no").drop(
        "digest", "copy_no"
    )
    return staged(deduplicated.join(texts, "handle"), "words")


def _align_batches(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        alignments = []
        for row in (scalar.as_py() for scalar in batch.to_struct_array()):
            text_words = np.frombuffer(row["handle_words"], WORD_HASH_DTYPE).tolist()
            source_words = np.frombuffer(row["source_words"], WORD_HASH_DTYPE).tolist()
            x0, y0 = row["handle_from"], row["source_from"]
            chain = [
                (x - x0, y - y0) for x, y in zip(row["handle_at"], row["source_at"])
            ]
            for passage in align(
                text_words, source_words, chain, search.reach, search.min_identity
            ):
                if passage.end - passage.start >= search.min_words:
                    spans = dict(
                        zip(_SPAN_FIELDS, map(sum, zip(passage, (x0, x0, y0, y0))))
                    )
                    pair = {name: row[name] for name in _PAIR_FIELDS}
                    alignments.append(pair | spans | {"identity": passage.identity})
        yield pa.RecordBatch.from_pylist(alignments, _ALIGNMENT_SCHEMA)


def _align_chains(
    chains: DataFrame, words: DataFrame, search: SearchConfig
) -> DataFrame:
    """Align chains into passages. Texts are sliced to each chain's context before the next step."""
    enriched_chains = chains
    word_bytes = WORD_HASH_DTYPE.itemsize
    for side, other_side in (("handle", "source"), ("source", "handle")):
        side_words = bloom_filter_rows(words.toDF(side, "words"), chains, [side])
        start = F.greatest(F.array_min(f"{side}_at") - search.reach, F.lit(0))
        length = F.array_max(f"{side}_at") + search.reach - start
        context = F.substring("words", start * word_bytes + 1, length * word_bytes)
        enriched_chains = (
            salted_join(
                enriched_chains,
                side_words,
                [side],
                row_id=other_side,
                sampled_from=chains,
            )
            .withColumns({f"{side}_from": start, f"{side}_words": context})
            .drop("words")
        )
    alignments = enriched_chains.mapInArrow(
        partial(_align_batches, search), from_arrow_schema(_ALIGNMENT_SCHEMA)
    )
    return staged(alignments, "passages")


def _filter_contiguous_seeds(seeds: DataFrame, search: SearchConfig) -> DataFrame:
    """Keep runs of seeds that are dense and long enough to belong to an exact duplicate."""
    text_window = Window.partitionBy("handle").orderBy("at")
    run_window = Window.partitionBy("handle", "run")
    min_span = search.min_words - search.seed_words - 2 * (search.window - 1)
    return (
        seeds.withColumn("gap", F.col("at") - F.lag("at").over(text_window))
        .withColumn("run", F.count_if(F.col("gap") > search.window).over(text_window))
        .withColumn("span", F.max("at").over(run_window) - F.min("at").over(run_window))
        .where(F.col("span") >= min_span)
        .drop("gap", "run", "span")
    )


def _generate_long_seeds(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of `min_words` words around each candidate position in `spots`.

    `asking` marks the seeds around an uncovered anchor. Of identical seeds that start in the same
    bucket of `min_words` positions, only the first and last are kept, as they cover the others.
    """
    offsets = np.arange(search.min_words - search.seed_words + 1)

    def build_covering_mask(positions: pa.ListScalar, n_seeds: int) -> np.ndarray:
        mask = np.zeros(n_seeds, bool)
        starts = np.subtract.outer(positions.values.to_numpy(), offsets)
        mask[starts[(starts >= 0) & (starts < n_seeds)]] = True
        return mask

    def extract_seeds(
        words: pa.Scalar, candidates: pa.ListScalar, uncovered: pa.ListScalar
    ) -> tuple:
        words = np.frombuffer(words.as_py(), WORD_HASH_DTYPE).astype(np.uint64)
        keys = rolling_hashes(words, search.min_words).view(np.int64)
        starts = np.flatnonzero(build_covering_mask(candidates, len(keys)))
        is_probe = build_covering_mask(uncovered, len(keys))[starts]

        group_keys = keys[starts] + 2 * (starts // search.min_words) + is_probe
        order = np.argsort(group_keys, kind="stable")
        bounds = run_bounds(group_keys[order])
        is_first_or_last = np.zeros(len(starts), bool)
        is_first_or_last[bounds[:-1]] = is_first_or_last[bounds[1:] - 1] = True
        selected = order[is_first_or_last]
        return keys[starts[selected]], starts[selected].astype("i4"), is_probe[selected]

    for batch in filter(len, batches):
        seeds = list(
            map(extract_seeds, batch["words"], batch["spots"], batch["unexplained"])
        )
        row_indices = np.arange(len(batch)).repeat([len(keys) for keys, *_ in seeds])
        texts = batch.select(["handle", "first_id"]).take(row_indices)
        columns = [*texts.columns, *map(np.concatenate, zip(*seeds))]
        yield pa.record_batch(columns, [*texts.column_names, "key", "at", "asking"])


def _find_uncovered_exact_repeats(
    words: DataFrame,
    seeds: DataFrame,
    anchors: DataFrame,
    alignments: DataFrame,
    search: SearchConfig,
) -> DataFrame:
    """Find exact duplicates that contain an anchor not yet covered by `alignments`."""
    covered_spans = alignments.groupBy("handle").agg(
        F.expr("collect_list(struct(start, end)) AS spans")
    )
    is_covered = (
        f"exists(spans, s -> s.start <= at AND at + {search.seed_words:d} <= s.end)"
    )
    uncovered_anchors = (
        _filter_contiguous_seeds(anchors.select("key", "handle", "at"), search)
        .join(covered_spans, "handle", "left")
        .where(f"{is_covered} IS NOT TRUE")
        .drop("spans")
        .transform(staged, "unexplained")
    )
    if uncovered_anchors.isEmpty():
        return alignments.limit(0)

    uncovered_positions = uncovered_anchors.groupBy("handle").agg(
        F.collect_list("at").alias("unexplained")
    )
    candidates = (
        bloom_filter_rows(
            _filter_contiguous_seeds(seeds, search), uncovered_anchors, ["key"]
        )
        .groupBy("handle", "first_id")
        .agg(F.collect_list("at").alias("spots"))
        .join(uncovered_positions, "handle", "left")
        .withColumn("unexplained", F.coalesce("unexplained", F.array()))
        .transform(staged, "spots")
    )
    words = staged(bloom_filter_rows(words, candidates, ["handle"]), "words")
    long_seeds = candidates.join(words, "handle").mapInArrow(
        partial(_generate_long_seeds, search),
        "handle bigint, first_id bigint, key bigint, at int, asking boolean",
    )
    anchors = _find_anchors(staged(long_seeds, "long-seeds")).where("asking")
    return _align_chains(
        _build_chains(anchors, search.max_gap, min_span=0), words, search
    )


def _with_words(spans: DataFrame, words: DataFrame) -> DataFrame:
    """Join each staged span to its `words`, sliced from `start` to `end`."""
    word_bytes = WORD_HASH_DTYPE.itemsize
    span_words = F.expr(
        f"substring(words, int(start * {word_bytes} + 1), int((end - start) * {word_bytes}))"
    )
    return salted_join(spans, words, ["handle"], row_id="key").withColumn(
        "words", span_words
    )


def _with_spans(texts: DataFrame, alignments: DataFrame) -> DataFrame:
    covered_spans = alignments.groupBy("handle").agg(
        F.expr("collect_set(struct(start, end)) AS spans")
    )
    return texts.join(covered_spans, "handle", "left")


def _build_probes(shared: DataFrame, rule: PassageRule) -> DataFrame:
    probes = shared.mapInArrow(
        partial(stretches, rule, True), from_arrow_schema(SPAN_SCHEMA)
    )
    return staged(probes, "askers")


def _listed(
    shared: DataFrame, map_batches: Callable, key_bitset: Broadcast, schema: pa.Schema
) -> DataFrame:
    """Apply `map_batches` to the texts' shared-seed marks, passing a bitset of the keys to select."""
    return shared.drop("spans").mapInArrow(
        lambda batches: map_batches(batches, key_bitset.value),
        from_arrow_schema(schema),
    )


def _find_probed_sources(
    shared: DataFrame, probes: DataFrame, rule: PassageRule
) -> DataFrame:
    """Return the sources whose key is probed by a later text, with that key's number of `salts`."""
    probe_stats = probes.groupBy("key").agg(
        F.expr("max(age) AS last"),
        F.expr(f"ceil(count(*) / {_PROBES_PER_GROUP}) AS salts"),
    )
    with key_bits(probes) as key_bitset:
        sources = _listed(
            shared, partial(stretches, rule, False), key_bitset, SPAN_SCHEMA
        )
        sources = salted_join(
            sources, probe_stats, ["key"], row_id="handle", sampled_from=probes
        )
        return staged(sources.where("age < last").drop("last"), "sources")


def _filter_matched_probes(
    probes: DataFrame, sources: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep the probes whose key occurs in an earlier text, adding that key's `extra_cols`."""
    source_keys = sources.groupBy("key", *extra_cols).agg(F.expr("min(age) AS first"))
    probes = salted_join(
        probes.select(*SPAN_SCHEMA.names), source_keys, ["key"], row_id="handle"
    )
    return staged(probes.where("age > first").drop("first"), "askers")


def _compare_probes_to_sources(
    probes: DataFrame,
    source_texts: DataFrame,
    words: DataFrame,
    alignments: DataFrame,
    rule: PassageRule,
) -> DataFrame:
    """Compare each staged probe with the sources that share its key, until it is fully covered."""
    sources = _find_probed_sources(source_texts, probes, rule)
    probes = _filter_matched_probes(probes, sources, "salts")
    probes = _with_words(
        probes, _with_spans(bloom_filter_rows(words, probes, ["handle"]), alignments)
    ).selectExpr(
        "* EXCEPT (salts, spans)",
        "filter(spans, s -> s.start < end AND start < s.end) AS spans",
        "pmod(xxhash64(handle, start), salts) AS salt",
        "false AS is_source",
    )
    # Deduplicate sources with identical words, keeping the earliest.
    sources = (
        _with_words(sources, bloom_filter_rows(words, sources, ["handle"]))
        .groupBy("key", "salts", "words")
        .agg(F.expr("min(struct(age, start, first_id, handle)) AS first"))
        .select("*", "first.*")
        .selectExpr(
            "* EXCEPT (salts, first)", "explode(sequence(0L, salts - 1)) AS salt"
        )
        .withColumn("is_source", F.lit(True))
    )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in batched(find_duplicate_passages(rule, batches), 10_000):
            yield pa.RecordBatch.from_pylist(list(passages), _ALIGNMENT_SCHEMA)

    return (
        probes.unionByName(sources, allowMissingColumns=True)
        .repartition(shuffle_partitions(probes), "key", "salt")
        .sortWithinPartitions("key", "salt", "is_source", "age", "start")
        .mapInArrow(compare_batches, from_arrow_schema(_ALIGNMENT_SCHEMA))
        .distinct()
        .transform(staged, "passages")
    )


def _find_remaining_passages(
    words: DataFrame, shared: DataFrame, alignments: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find duplicates of any earlier text that contain a seed not yet covered by `alignments`."""
    shared = staged(_with_spans(shared, alignments), "shared-seeds")
    probes = _build_probes(shared, rule)
    if probes.isEmpty():
        return alignments.limit(0)
    # Near duplicates have far more sources than are ever compared, so generate sources on demand.
    with key_bits(probes) as key_bitset:
        source_keys = staged(
            _listed(shared, partial(offers, rule), key_bitset, SOURCE_KEY_SCHEMA),
            "offers",
        )
    source_texts = staged(
        bloom_filter_rows(shared.drop("spans"), source_keys, ["age"]), "shared-seeds"
    )
    probes = _filter_matched_probes(probes, source_keys)

    # A passage has many seed pairs. Comparing its longest probes first resolves most of the others.
    longest_probes = (
        probes.groupBy("handle", F.expr(f"start DIV {rule.min_words:d}"))
        .agg(
            F.max(F.struct(F.expr("end - start AS size"), *SPAN_SCHEMA.names)).alias(
                "stretch"
            )
        )
        .select("stretch.*")
        .transform(staged, "askers")
    )
    new_alignments = _compare_probes_to_sources(
        longest_probes, source_texts, words, alignments, rule
    )
    alignments = alignments.union(new_alignments)
    shared = _with_spans(
        bloom_filter_rows(shared.drop("spans"), probes, ["handle"]), alignments
    )
    return new_alignments.union(
        _compare_probes_to_sources(
            _build_probes(shared, rule), source_texts, words, alignments, rule
        )
    )


def _find_repeated_passages(
    docs: DataFrame, texts: DataFrame, search: SearchConfig
) -> DataFrame:
    total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    blocks = _with_word_hashes(docs, assign_blocks(texts), search)
    # A word averages about six bytes, and the minimizer density is 2 / (window + 1).
    seeds = _find_shared_minimizers(
        blocks, expected=total_bytes / 3 / (search.window + 1)
    )
    seeds = staged(seeds.join(texts.select("handle", "first_id"), "handle"), "seeds")
    anchors = staged(_find_anchors(seeds), "anchors")
    # Shorter chains are mostly common phrases. The final pass finds any real passages among them.
    chains = _build_chains(anchors, search.max_gap, min_span=search.min_words // 4)
    blocks, words = blocks.drop("minimizers"), blocks.select("handle", "words")
    alignments = _align_chains(chains, words, search)
    alignments = alignments.union(
        _find_uncovered_exact_repeats(words, seeds, anchors, alignments, search)
    )
    rule = PassageRule(
        search.min_words, search.min_identity, search.sure_words, search.max_gap
    )
    shared = mark_shared_seeds(
        blocks, total_bytes, _PARTS if total_bytes > _ONE_PART_BYTES else 1, rule
    )
    return alignments.union(_find_remaining_passages(words, shared, alignments, rule))


def _strip_passages(row: dict, min_words: int) -> dict:
    text = row["text"]
    if not row["passages"] and (row["copies"] or 1) == 1:
        return dict(
            zip(
                _RESULT_SCHEMA.names,
                (row["doc_id"], bool(row["is_source"]), 0, [], text),
            )
        )

    text = text.encode()
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.flatnonzero(is_space[:-1] > is_space[1:]).tolist()
    n_words = len(offsets)
    passages = row["passages"] or []
    has_exact_duplicate = row["copies"] > 1 and n_words >= min_words
    if has_exact_duplicate and row["doc_id"] != row["first_id"]:
        passages = [
            dict(
                zip(_PASSAGE_TYPE.names, (row["first_id"], 0, n_words, 0, n_words, 1.0))
            )
        ]

    offsets.append(len(text))
    outermost_passages = []
    retained_chunks = []
    prev_end = 0
    resume_offset = 0
    n_removed = 0
    for passage in sorted(passages, key=lambda p: (p["start"], -p["end"])):
        if passage["end"] > prev_end:
            outermost_passages.append(passage)
            retained_chunks.append(text[resume_offset : offsets[passage["start"]]])
            n_removed += passage["end"] - max(passage["start"], prev_end)
            prev_end = passage["end"]
            resume_offset = offsets[passage["end"]]
    shares_passage = bool(passages or has_exact_duplicate or row["is_source"])
    cleaned_text = b"".join([*retained_chunks, text[resume_offset:]]).decode()
    return dict(
        zip(
            _RESULT_SCHEMA.names,
            (
                row["doc_id"],
                shares_passage,
                n_removed,
                outermost_passages,
                cleaned_text,
            ),
        )
    )


def remove_repeated_passages(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Remove from each row's `text` the passages that also occur in a document with a smaller id.

    The result also has `doc_id`, `n_removed_words` and the removed `passages`, which may overlap.
    Each passage has its `start` and `end` word offsets, the matching offsets in `source_doc_id`,
    and its `identity`. `shares_passage` is true for both the source and the duplicate document.

    An exact duplicate of at least `min_words` words counts as one passage and becomes empty.
    Repetition that occurs only within one document is kept. A null text is returned empty, and long
    texts are not truncated. Every input row produces an output row. Rows with the same id and text
    count as one document, null ids sort last, and ties between texts with the same id are broken
    deterministically. Other columns are ignored. Rows that the Bloom filter shows to share no
    passage are not shuffled.
    """
    keyed_docs = with_text_keys(docs)
    texts = keyed_docs.groupBy("handle").agg(
        F.min("doc_id").alias("first_id"),
        F.count_distinct(F.struct("doc_id")).alias("copies"),
        F.max(F.octet_length("text")).alias("bytes"),
    )
    texts = staged(texts, "texts")
    alignments = _find_repeated_passages(docs, texts, search)

    passage = F.struct(*_PASSAGE_TYPE.names).alias("passage")
    alignment_sides = alignments.select("handle", passage).union(
        alignments.selectExpr("source", "NULL").distinct()
    )
    matched_texts = alignment_sides.groupBy("handle").agg(
        F.sort_array(F.collect_list("passage")).alias("passages"),
        F.expr("any(passage IS NULL) AS is_source"),
    )
    matched_texts = texts.join(matched_texts, "handle", "left").where(
        "copies > 1 OR passages IS NOT NULL"
    )
    matched_texts = staged(matched_texts.drop("bytes"), "involved")

    def remove_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            cleaned_rows = [
                _strip_passages(row, search.min_words) for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(cleaned_rows, _RESULT_SCHEMA)

    candidate_docs = bloom_filter_rows(keyed_docs, matched_texts, ["handle"])
    candidate_docs = salted_join(
        candidate_docs, matched_texts, ["handle"], "left", "doc_id"
    )
    unmatched_docs = bloom_filter_rows(
        keyed_docs, matched_texts, ["handle"], "left_anti"
    )
    return candidate_docs.mapInArrow(
        remove_passages, from_arrow_schema(_RESULT_SCHEMA)
    ).union(unmatched_docs.selectExpr("doc_id", "false", "0", "array()", "text"))
