"""Streaming deduplication for heavily duplicated rows."""

import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop duplicates by key, however late they arrive. Rows sharing a key must be identical.

    Streaming `dropDuplicates` has no partial aggregation before its shuffle, so all duplicates of
    a row would go to one task. To avoid that skew, most are dropped map-side first.
    """
    return stream_df.mapInArrow(
        _deduplicate_within_batches, stream_df.schema.toNullable()
    ).dropDuplicates(list(key_cols))
