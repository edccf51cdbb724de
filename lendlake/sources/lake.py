"""Data lake storage: named Parquet tables under one root folder.

Every write goes to a new numbered folder inside its table, such as `000007-append`, and is
committed once Spark adds the `_SUCCESS` marker. A job that fails midway therefore leaves the table
unchanged, and a job can read the table it is writing. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.errors import InvalidInput
from lendlake.plans.joins import prefilter_multivalued_keys, lookup_join, anti_join_keys
from lendlake.plans.sizes import estimated_bytes, with_known_size
from lendlake.plans.staging import new_staging_path
from lendlake.schemas import APPLICATION_KEY, TRANSACTION_KEY
from lendlake.sources.folders import resolve_hadoop_path, glob_paths

# Upserts are merged on read. After this many, the whole table is compacted.
MAX_PENDING_UPSERTS = 16

# Tiered compaction: this many consecutive small appends are merged into one, and the results are
# merged likewise. A table of n small appends is read from about log(n) times this many folders.
_APPENDS_PER_FOLD = 8
_MAX_COMPACTION_BYTES = 1 << 30

# Key columns of each table that supports upserts.
TABLE_KEYS = {
    "silver": TRANSACTION_KEY,
    "ledger": APPLICATION_KEY,
    "marts/fct_credit_metrics_by_customer": APPLICATION_KEY,
    "live/account_balances": ["account_number"],
    "live/daily_cash_flow": [*APPLICATION_KEY, "date"],
    "live/decision_matches": ["event_id"],
    "quarantine/status_events": ["event_id"],
}

_COMMIT_NAME_PATTERN = re.compile(
    r"(\d+)-(replace|append|upsert)(?:-([\w.-]+)|_from_(\d+))?"
)


@dataclass(frozen=True, order=True)
class _Commit:
    """A commit folder. A compacted append covers all commits from `first` through `number`."""

    number: int
    kind: str
    tag: str
    first: int
    name: str

    @classmethod
    def named(cls, name: str) -> _Commit | None:
        if match := _COMMIT_NAME_PATTERN.fullmatch(name):
            return cls(
                int(match[1]), match[2], match[3] or "", int(match[4] or match[1]), name
            )
        return None

    def times_folded(self) -> int:
        return int(math.log(self.number - self.first + 1, _APPENDS_PER_FOLD))


def _build_glob_after(version: int) -> str:
    """Build a glob matching all commit folders after `version`. It may match a few others too."""
    digits = f"{version:06d}"
    prefixes = [
        f"{digits[:i]}[{int(d) + 1}-9]" for i, d in enumerate(digits) if d != "9"
    ]
    return "{" + ",".join([*prefixes, "[0-9]" * (len(digits) + 1)]) + "}*"


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.typeName() for field in schema}


def _drop_superseded_lines(lines: DataFrame, upserts: list[_Commit]) -> DataFrame:
    """Drop statement lines whose key appears in an upsert later than their own `_write`."""
    version = F.col("_write")
    join_keys = [*TRANSACTION_KEY, "_write"]
    latest_upsert = F.max(
        F.when(version.isin([upsert.number for upsert in upserts]), version)
    )
    superseded_keys = (
        prefilter_multivalued_keys(lines, APPLICATION_KEY, "_write")
        .groupBy(TRANSACTION_KEY)
        .agg(latest_upsert.alias("_newest"), F.collect_set(version).alias("_writes"))
        .withColumn("_write", F.explode("_writes"))
        .filter("_write < _newest")
        .select(join_keys)
    )
    return anti_join_keys(
        lines, with_known_size(superseded_keys, "replaced-keys"), join_keys
    )


class Table:
    """A versioned Parquet table in the lake.

    A write may have a `tag`, such as a stream's batch id. A second append or upsert with the same
    tag is skipped, which makes replays after a failure idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = ()):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._written_schemas: dict[str, StructType] = {}
        self._seen: list[_Commit] = []

    def exists(self) -> bool:
        return bool(self._finished())

    def version(self) -> int:
        """Return the latest completed commit number, or 0 if the table doesn't exist."""
        return max((commit.number for commit in self._finished()), default=0)

    def tags(self) -> list[str]:
        return [commit.tag for commit in self._finished() if commit.tag]

    def origin(self) -> str:
        """Return the tag of the latest replace commit, or an empty string if there is none."""
        return "".join(
            commit.tag for commit in self._current()[:1] if commit.kind == "replace"
        )

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't change the returned DataFrame."""
        commits = self._current()
        if all(commit.kind != "upsert" for commit in commits):
            return self._scan(commits)
        self._require_key()
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        rows = self._numbered(commits)
        # Only statement lines can have duplicate keys. Other keyed tables have one row per key.
        if self.key == TRANSACTION_KEY:
            return _drop_superseded_lines(rows, upserts).drop("_write")
        latest_upserts = (
            self._numbered(upserts)
            .groupBy(self.key)
            .agg(F.max("_write").alias("_newest"))
        )
        return (
            lookup_join(rows, latest_upserts, self.key, "left")
            .filter("_newest IS NULL OR _write >= _newest")
            .drop("_write", "_newest")
        )

    def written_after(self, version: int) -> DataFrame:
        """Return the rows written after `version`, including those since superseded by upserts.

        Earlier rows are also included if their appends have been compacted since that version.
        """
        return self._scan(
            [commit for commit in self._current() if commit.number > version]
        )

    def replace(self, rows: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's rows and schema, and return the stored rows."""
        self._write(rows, "replace", tag)
        return self.read()

    def append(self, rows: DataFrame, tag: str = "") -> None:
        self._write(rows, "append", tag)
        self._fold_appends()

    def append_if_any(self, rows: DataFrame, tag: str = "") -> None:
        """Append `rows`. If there are none, the table is neither changed nor created."""
        commit = self._write(rows, "append", tag)
        if commit and self._scan([commit]).isEmpty():
            # Roll back the empty commit. This deletes only the folder created by the write above.
            file_system, commit_path = resolve_hadoop_path(
                self.spark, self._folder(commit)
            )
            file_system.delete(commit_path, True)
        self._fold_appends()

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Replace all stored rows for each key in `rows`. Only the new rows are written."""
        self._require_key()
        self._write(rows, "upsert" if self.exists() else "replace", tag)
        if (
            sum(commit.kind == "upsert" for commit in self._current())
            >= MAX_PENDING_UPSERTS
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a single commit to speed up reads after many small writes."""
        self.replace(self.read())

    def superseded_folders(self) -> list[str]:
        """List folders that new readers no longer use. Deletion is left to a retention policy.

        Deleting a folder also deletes its tag, so keep those of runs that might still be replayed.
        """
        active = self._current()
        completed = self._writes_after([], "/_SUCCESS")
        return [
            self._folder(c) for c in completed if c < active[-1] and c not in active
        ]

    def _folder(self, commit: _Commit) -> str:
        return f"{self.path}/{commit.name}"

    def _writes_after(self, known: list[_Commit], suffix: str = "") -> list[_Commit]:
        last_version = known[-1].number if known else 0
        paths = glob_paths(
            self.spark, f"{self.path}/{_build_glob_after(last_version)}{suffix}"
        )
        commits = (
            _Commit.named(path.removesuffix(suffix).rpartition("/")[2])
            for path in paths
        )
        return sorted(
            commit for commit in commits if commit and commit.number > last_version
        )

    def _finished(self) -> list[_Commit]:
        """List completed commits. Only the latest can be rolled back, so the rest are cached."""
        cached = self._seen[:-1]
        self._seen = cached + self._writes_after(cached, "/_SUCCESS")
        return self._seen

    def _current(self) -> list[_Commit]:
        """List commits from the latest replace onward, except those superseded by compaction."""
        active: list[_Commit] = []
        for commit in reversed(self._finished()):
            if not active or commit.number < active[-1].first:
                active.append(commit)
            if commit.kind == "replace":
                break
        return active[::-1]

    def _fold_appends(self) -> None:
        recent_commits = self._current()[-_APPENDS_PER_FOLD:]
        levels = [
            commit.times_folded()
            for commit in recent_commits
            if commit.kind == "append"
        ]
        if len(levels) == _APPENDS_PER_FOLD and levels[0] <= levels[-1]:
            rows = self._scan(recent_commits)
            if estimated_bytes(rows) <= _MAX_COMPACTION_BYTES:
                self._write(rows, f"append_from_{recent_commits[0].first}", tag="")
                self._fold_appends()

    def _require_key(self) -> None:
        if not self.key:
            raise ValueError(f"Open {self.path} with its key to write or read upserts")

    def _require_same_types(self, rows: DataFrame) -> None:
        """Reject type changes, which Parquet can't merge. Columns and struct fields may vary."""
        for latest in self._current()[-1:]:
            stored_types = _get_column_types(
                self._written_schemas.get(latest.name) or self._scan([latest]).schema
            )
            for name, data_type in _get_column_types(rows.schema).items():
                if stored_types.get(name, data_type) != data_type:
                    raise InvalidInput(
                        f"{name} is {stored_types[name]} in {self.path}, not {data_type}"
                    )

    def _write(self, rows: DataFrame, kind: str, tag: str) -> _Commit | None:
        if kind != "replace":
            if tag and tag in self.tags():
                return None
            self._require_same_types(rows)
        cached = self._seen[:-1]
        version = 1 + max(
            (c.number for c in cached[-1:] + self._writes_after(cached)), default=0
        )
        commit = _Commit.named(f"{version:06d}-{kind}" + (f"-{tag}" if tag else ""))
        if commit is None:
            raise InvalidInput(
                f"The run id or tag {tag!r} may hold only letters, digits and .-_"
            )
        rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._folder(commit), mode="errorifexists")
        self._written_schemas[commit.name] = rows.schema.toNullable()
        return commit

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise InvalidInput(f"There is nothing to read at {self.path}")
        # Use the cached schema when possible to avoid a schema inference job.
        schema, *other_schemas = (
            self._written_schemas.get(commit.name) for commit in commits
        )
        if schema and all(other == schema for other in other_schemas):
            reader = self.spark.read.schema(schema)
        else:
            reader = self.spark.read.option("mergeSchema", len(commits) > 1)
        return reader.parquet(*map(self._folder, commits))

    def _numbered(self, commits: list[_Commit]) -> DataFrame:
        """Read rows with their commit number in `_write`. Consecutive non-upserts share a number."""
        grouped = groupby(
            commits, lambda commit: commit.number if commit.kind == "upsert" else None
        )
        commit_groups = (list(group) for _, group in grouped)
        scans = (
            self._scan(group).withColumn("_write", F.lit(group[0].number))
            for group in commit_groups
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), scans)


class Lake:
    """A catalog of tables under a root folder on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}
        self.bronze = self.table("bronze")
        self.silver = self.table("silver")
        self.ledger = self.table("ledger")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the cluster's shared checkpoint folder."""
        return cls(spark, new_staging_path(spark, "lake"))

    def table(self, name: str, key: Sequence[str] = ()) -> Table:
        """Return a table by its path relative to the root. Pass `key` to upsert a custom table."""
        table = self._tables.setdefault(name, Table(self.spark, f"{self.root}/{name}"))
        table.key = list(key or table.key or TABLE_KEYS.get(name, ()))
        return table

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table, which stores invalid input intact for repair."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")
