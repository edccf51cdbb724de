import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import lendlake
from lendlake.llm.__main__ import main
from tests.llm.support import DOCUMENT_SCHEMA, generate_text
from tests.support import make_df


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_components" in capsys.readouterr().out


def test_query_runs_without_package_installed_on_executors(spark, own_data, tmp_path):
    docs_df = make_df(
        DOCUMENT_SCHEMA, [(1, generate_text(9, 1)), (2, generate_text(9, 1).upper())]
    )
    docs_df.write.parquet(f"{own_data.path}/documents.parquet")
    repo_root = str(Path(lendlake.__file__).parent.parent)
    script = f"import sys; sys.path.append({repo_root!r}); from lendlake.llm.__main__ import main; main()"
    arguments = [
        "near_duplicate_components",
        "--data",
        own_data.path,
        "--output",
        "out",
    ]
    environment = os.environ | {"PYTHONPATH": ""}
    command = [sys.executable, "-c", script, *arguments]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert pq.read_table(tmp_path / "out")["component_id"].to_pylist() == [1, 1]
