"""Tests for the toxicity classifier. The insults in this file are made-up words."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from lendlake.llm import queries, recurrent
from lendlake.llm.toxicity import fit_toxicity_model, train_toxicity_model
from tests.llm.support import (
    make_corpus,
    generate_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_rows, collect_sorted_values

LABEL_SCHEMA = "doc_id bigint, label int"


def make_toxic_text(word_count: int, seed: object, position: int, insult: str) -> str:
    words = generate_words(word_count, seed)
    return " ".join([*words[:position], insult, *words[position:]])


@pytest.fixture(scope="module")
def model(spark):
    insults = ["zorgnax", "zorgnaxy", "zorgnaxing", "quixwhozzle"]
    rows = [
        (n, make_toxic_text(90, n, n % 90, insults[n // 2 % 4] * (n % 2)))
        for n in range(300)
    ]
    return train_toxicity_model(
        make_corpus(rows), make_df(LABEL_SCHEMA, [(n, n % 2) for n in range(300)])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float)
        for name, w in recurrent.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_outputs = rng.normal(size=4)
    token_mask = np.arange(5)[:, None] <= np.arange(4)
    gradients, d_inputs = recurrent.run(weights, inputs, token_mask)[1](d_outputs)
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            before = recurrent.run(weights, inputs, token_mask)[0] @ d_outputs
            values[index] += 1e-7
            after = recurrent.run(weights, inputs, token_mask)[0] @ d_outputs
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_detects_insults_at_any_position_and_in_unseen_forms(model):
    toxic_texts = [
        make_toxic_text(100, "new", position, "Zorgnaxers!") for position in range(101)
    ]
    toxic_texts += [make_toxic_text(60_000, "long", 60_000, "quixwhozzle"), "zorgnax"]
    assert (model.predict(pa.array(toxic_texts)) >= 0.5).all()
    assert (
        model.predict(pa.array([generate_text(n, -n) for n in range(1, 200)])) < 0.5
    ).all()


def test_model_learns_from_word_order():
    def make_text(n: int) -> str:
        return make_toxic_text(
            20, n, n % 20, "you zorgnax never" if n % 2 else "never zorgnax you"
        )

    model = fit_toxicity_model(
        pa.array(map(make_text, range(400))), np.arange(400) % 2 == 1
    )
    scores = model.predict(pa.array(map(make_text, range(400, 600))))
    assert np.mean((scores >= 0.5) == np.arange(200) % 2) > 0.95


def test_scores_edge_case_rows(model):
    docs_df = make_corpus(make_edge_case_rows())
    scored_df = docs_df.withColumn("score", model.score())
    scores = collect_sorted_values(scored_df, "doc_id", "score")
    assert scored_df.columns == docs_df.columns and len(scores) == len(
        make_edge_case_rows()
    )
    assert all(0 <= score < 0.5 for _, score in scores)
    assert [dict(scores)[n] for n in (9000, 9001, 9002)] == [0, 0, 0]


@pytest.mark.parametrize("labels", [[], [(9000, 1), (9003, 0)]])
def test_predicts_non_toxic_without_usable_training_data(spark, labels):
    model = train_toxicity_model(
        make_corpus(make_edge_case_rows()), make_df(LABEL_SCHEMA, labels)
    )
    assert make_corpus([]).select(model.score()).collect() == []
    assert (
        make_corpus([(1, generate_text(90, 1))]).select(model.score()).first()[0] < 0.5
    )


def test_query_beats_all_negative_baseline_on_held_out_labels(spark, landed):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.toxicity_scores(spark, landed.path))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = [
        (r["doc_id"], r["toxic"])
        for r in landed.rows("labels")
        if r["toxic"] is not None
    ]
    held_out = [
        (rows_by_id[doc_id]["predicted"], label)
        for doc_id, label in labels
        if rows_by_id[doc_id]["held_out"]
    ]
    assert sum(predicted != label for predicted, label in held_out) < sum(
        label for _, label in held_out
    )
