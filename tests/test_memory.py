import platform
import re
from pathlib import Path

import pytest

from lendlake.plans import memory
from lendlake.plans.staging import staged

pytestmark = pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="needs glibc")


def resident_megabytes() -> int:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        >> 10
    )


def test_staging_releases_freed_memory_to_os(spark):
    # Keep a few blocks alive so the allocator can't trim the heap on its own.
    blocks = [b"x" * 50_000 for _ in range(4000)]
    blocks = blocks[99::100]
    rss_before_mb = resident_megabytes()
    staged(spark.range(3), "rows")
    assert resident_megabytes() < rss_before_mb - 100


def test_staging_succeeds_when_jvm_trim_is_unsupported(spark, monkeypatch):
    monkeypatch.setattr(memory, "_TRIM_COMMAND", "madeUpCommand")
    assert memory._trim_jvm(spark) is None
    assert staged(spark.range(3), "rows").count() == 3
