"""Corpus pipeline tests. The low-quality documents and the password are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from lendlake.llm.queries import vocabulary_path
from lendlake.plans.staging import staged
from tests.llm.support import (
    make_corpus,
    replace_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_final_plan, make_df, collect_rows, collect_sorted_values

CLEAN_DOCS = [(n, generate_text(80, n)) for n in range(40)]
LOW_QUALITY_DOCS = [
    (n, generate_text(80, n).replace(" ", " | ")) for n in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, generate_text(80, 0)),
    (201, replace_words(generate_text(80, 1), [40])),
]
CONTAMINATED_DOC = (300, f"{generate_text(40, 300)} {generate_text(10, 'item')}")
DOC_WITH_SECRET = (
    400,
    f"{generate_text(40, 400)} password=5be90c17fd4a3e8821 {generate_text(40, 401)}",
)


def documents(rows: list[tuple]):
    null_string = F.lit(None).cast("string")
    columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("bigint"),
    }
    return make_corpus(rows).withColumns(columns)


@pytest.fixture
def data_dir(spark, own_data) -> str:
    labels = [(n, 1) for n, _ in CLEAN_DOCS[:30] + make_edge_case_rows()] + [
        (n, 0) for n, _ in LOW_QUALITY_DOCS[:10]
    ]
    make_df("doc_id bigint, quality int", labels).write.parquet(
        f"{own_data.path}/labels.parquet"
    )
    benchmark_df = make_df(
        "item_id bigint, text string", [(1, generate_text(30, "item"))]
    )
    benchmark_df.write.parquet(f"{own_data.path}/benchmark.parquet")
    return own_data.path


def test_each_stage_affects_only_targeted_rows(spark, data_dir):
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        DOC_WITH_SECRET,
        *make_edge_case_rows(),
    ]
    docs_df = documents(rows)
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    high_quality = Counter(
        row for row in rows if row not in LOW_QUALITY_DOCS and (row[1] or "").strip()
    )
    deduplicated = Counter(high_quality.keys() - DUPLICATE_DOCS)
    decontaminated = deduplicated - Counter([CONTAMINATED_DOC])
    redacted = Counter(
        (n, text.replace("5be90c17fd4a3e8821", "[REDACTED]"))
        for n, text in decontaminated
    )

    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected in zip(
        filters, (high_quality, deduplicated, decontaminated, redacted), strict=True
    ):
        output_df = staged(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        assert Counter(collect_sorted_values(output_df, "doc_id", "text")) == expected
        docs_df = output_df
    assert all(row["n_chars"] == len(row["text"]) for row in collect_rows(docs_df))

    pieces = collect_sorted_values(
        pack(spark, docs_df, data_dir), "sequence_id", "offset", "ids"
    )
    token_ids = np.frombuffer(b"".join(piece[-1] for piece in pieces), "<u4")
    tokenized_docs = [
        part[:-1].tolist()
        for part in np.split(token_ids, np.flatnonzero(token_ids == 1) + 1)[:-1]
    ]
    texts = Tokenizer.from_file(vocabulary_path()).decode_batch(tokenized_docs)
    assert sorted(texts) == sorted(text for _, text in redacted)


def test_redaction_scans_each_text_once(spark, data_dir):
    redacted_df = corpus_pipeline.redact_secrets(
        spark, documents([DOC_WITH_SECRET]), data_dir
    )
    assert get_final_plan(redacted_df).count("secrets(") == 1


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    documents([]).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
