"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.queries import definition
from tests.support import DataFolder, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = [
    "digest",
    "handle",
    "row",
    "row_key",
    "words",
    "score",
    "size",
    "key",
    "start",
    "ids",
]

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"]


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(count: int, seed: object) -> str:
    return " ".join(generate_words(count, seed))


def replace_words(text: str, positions: Iterable[int], mark: str = "x") -> str:
    """Replace the word at each given position with `mark` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with null, blank and long texts, null IDs, a duplicate and an ID conflict."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\n\x0b\x0c\r"),
        (None, generate_text(30, "no id")),
        (None, None),
        (first_id + 3, generate_text(30, "twice")),
        (first_id + 3, generate_text(30, "twice")),
        (first_id + 4, generate_text(30, "one version")),
        (first_id + 4, generate_text(30, "another version")),
        (first_id + 5, "ÉCOLE école İ 東京 🙂 \x00 end"),
        (first_id + 6, generate_text(60_000, "long")),
        (first_id + 7, "z" * 50_000),
    ]


def make_corpus(rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs_df = make_df(DOCUMENT_SCHEMA, rows).repartition(3)
    return docs_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def defined(dataset: DataFolder, query_name: str) -> list[dict]:
    """Run a corpus query's reference SQL on the dataset in DuckDB and return the rows."""
    with duckdb.connect() as connection:
        for table_path in dataset.folder.glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return pa.table(connection.sql(definition(query_name))).to_pylist()
