"""Test RNN gradients and classification accuracy on held-out documents. Toxic terms are synthetic."""

import numpy as np
import pytest

from streamtable.llm.plans import toxicity_scores
from streamtable.llm.recurrent import forward, init_weights
from streamtable.llm.toxicity import fit_toxicity_model, score_toxicity, train
from tests.comparing import collect_dicts, read_dataset, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def make_toxic_text(n: int) -> str:
    return f"{generate_text(n, n % 70)} zorgax{generate_text(n, 1)} {generate_text(-n, 20)} vrixt {generate_text(n + 999, 9)}"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_toxic_text(n) if n % 3 == 0 else generate_text(n, n) for n in range(240)
    ]
    labels = [(n, int(n % 3 == 0)) for n in range(250)] + [(0, 1), (1, None), (None, 1)]
    docs_df = with_conflicting_columns(
        make_documents(spark, [*texts, None, "", (None, "no id"), (3, texts[3])])
    )
    return fit_toxicity_model(
        docs_df,
        with_conflicting_columns(spark.createDataFrame(labels, LABELS_SCHEMA)),
        steps=80,
    )


def test_backward_pass_matches_numerical_gradient():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) / 2
        for name, w in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = forward(weights, inputs, mask)[1](logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = forward(weights, inputs, mask)[0] @ logit_grads
            values[index] += 1e-7
            numerical_grad = (
                forward(weights, inputs, mask)[0] @ logit_grads - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-5)


def test_detects_toxic_passage_at_any_position(model):
    clean_words = generate_text(5000, 120).split()
    texts = [
        " ".join([*clean_words[:pos], "ZORGAXNEW vrixt", *clean_words[pos:]])
        for pos in range(121)
    ]
    assert (
        min(model.score(texts).to_pylist())
        > 0.5
        > model.score([" ".join(clean_words)])[0].as_py()
    )


def test_batch_scores_match_individual_scores(model):
    texts = ["", make_toxic_text(1), "ba", generate_text(1, 500), "?"]
    individual_scores = [model.score([text])[0].as_py() for text in texts]
    assert model.score(texts).to_pylist() == pytest.approx(individual_scores, abs=1e-5)


def test_scores_edge_case_and_very_long_texts(spark, model):
    long_text = generate_text(7, 60_000)
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [*EDGE_CASE_TEXTS, long_text, f"{long_text} zorgaxba vrixt"]
        ),
        "score",
    )
    scored_df = score_toxicity(docs_df, model)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    scores = [score for _, score in collect_tuples(scored_df.select("doc_id", "score"))]
    assert scores[:4] == [0, 0, 0, 0] and scores[4] == pytest.approx(scores[5])
    assert max(scores[:-1]) < 0.5 < scores[-1] <= 1


def test_handles_empty_and_single_class_training_data(spark):
    untrained_model = fit_toxicity_model(
        make_documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_toxicity(make_documents(spark, []), untrained_model).collect() == []
    assert untrained_model.score(["vrixt"])[0].as_py() < 0.5
    assert train(["vrixt"], [True], steps=5, seed=0).score(["ba"])[0].as_py() > 0.5
    assert (
        0
        <= train(["", "?"], [True, False], steps=5, seed=0).score(["ba"])[0].as_py()
        <= 1
    )


def test_classification_accuracy_on_held_out_documents(spark, large_sample_dir):
    labels_by_id = {
        row["doc_id"]: row["toxic"] for row in read_dataset(large_sample_dir, "labels")
    }
    predictions = collect_dicts(toxicity_scores(spark, large_sample_dir))
    assert len(predictions) == len(read_dataset(large_sample_dir, "documents"))
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in predictions)
    for label, min_recall in [(0, 0.97), (1, 0.9)]:
        held_out_rows = [
            r
            for r in predictions
            if r["held_out"] and labels_by_id.get(r["doc_id"]) == label
        ]
        assert (
            np.mean([row["predicted"] == label for row in held_out_rows]) >= min_recall
        )
