"""Test language identification: string kernel, Nyström regression and held-out accuracy."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from streamtable.llm.language import (
    SpectrumFeaturizer,
    fit_language_model,
    identify_language,
)
from streamtable.llm.plans import document_languages
from streamtable.llm.training import sample_balanced, limit_sample
from tests.comparing import assert_rows, collect_dicts, read_dataset, collect_tuples
from tests.llm.corpus import (
    make_documents,
    generate_text,
    with_conflicting_columns,
    write,
)

SYLLABLES = {
    "soft": "la le mi mo nu",
    "hard": "krz tsk grb pft",
    "greek": "λα μο νυ πε",
}
EXAMPLES = [
    (n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 15)
]


def ngram_cosine_similarity(left, right):
    def get_ngrams(text):
        padded_words = [f" {word} " for word in text.lower().split()]
        return {
            w[i : i + n]
            for w in padded_words
            for i in range(len(w) - 1)
            for n in range(1, 5)
        }

    return (
        len(get_ngrams(left) & get_ngrams(right))
        / (len(get_ngrams(left)) * len(get_ngrams(right))) ** 0.5
    )


def test_feature_dot_products_match_presence_kernel():
    texts = ["banana BAND", "a bandana", "nab nab nab", "λαμο"]
    (features,) = SpectrumFeaturizer(bits=20).presence(texts)
    assert features @ features.T == pytest.approx(
        np.array([[ngram_cosine_similarity(a, b) for b in texts] for a in texts])
    )


def test_matches_exact_kernel_ridge_when_all_texts_are_landmarks(spark):
    model = fit_language_model(make_documents(spark, EXAMPLES), ridge=0.1)
    features = np.vstack(
        list(model.spectrum.presence([text for _, text, _ in EXAMPLES]))
    )
    gram = features @ features.T
    targets = [[lang == label for label in model.languages] for *_, lang in EXAMPLES]
    expected = gram @ np.linalg.solve(
        gram + 0.1 * np.eye(len(gram)), np.array(targets, float)
    )
    assert features @ model.weights == pytest.approx(expected, abs=1e-3)


def test_identify_language_handles_edge_cases(spark):
    ignored_rows = [
        (None, None, "null"),
        (50, "123", "digits"),
        (51, "lale", None),
        EXAMPLES[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(make_documents(spark, EXAMPLES + ignored_rows)),
        n_landmarks=20,
    )
    assert model.languages == sorted(SYLLABLES)
    digit_prefixed_text = "12 " * 100_000 + generate_text(1, 20, SYLLABLES["greek"])
    cases = [
        (None, "und"),
        ("", "und"),
        ("4 + 4 😀", "und"),
        ("MILALE", "soft"),
        ("MILALE", "soft"),
    ]
    cases += [
        (digit_prefixed_text, "greek"),
        (generate_text(99, 50_000, SYLLABLES["hard"]), "hard"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _ in cases]), "score", "lang_pred"
    )
    predictions = identify_language(docs, model)
    assert sorted(predictions.columns) == sorted(docs.columns)
    assert_rows(predictions.select("text", "lang_pred"), cases)
    for lang, score in collect_tuples(predictions.select("lang_pred", "score")):
        assert score == 0 if lang == "und" else 0.5 < score <= 1
    assert model.predict(["漢字だけの文です"]).field("score")[0].as_py() < 0.5


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(make_documents(spark, []))
    assert identify_language(make_documents(spark, []), model).isEmpty()
    predictions = identify_language(make_documents(spark, ["lale"]), model)
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])


def test_sample_is_balanced_bounded_and_independent_of_partitioning(spark):
    def collect_sample(n_partitions, max_bytes):
        df = spark.range(0, 9000, 1, n_partitions).select(
            expr("if(id % 3 > 0, format_string('%05d', id), 'copy!') AS text"),
            (col("id") % 30 == 1).alias("label"),
        )
        sampled_df = limit_sample(sample_balanced(df, "text", 200), 200, max_bytes)
        return collect_tuples(sampled_df.select("text", "label"))

    sampled_rows = collect_sample(1, 10**6)
    assert sampled_rows == collect_sample(7, 10**6)
    assert 180 <= len(set(sampled_rows)) == len(sampled_rows) <= 200
    assert 70 <= sum(label for _, label in sampled_rows) <= 140
    assert len(collect_sample(7, 48)) == 10


def test_held_out_accuracy_meets_threshold(spark, sample_dir):
    lang_by_id = {
        doc["doc_id"]: doc["lang"] for doc in read_dataset(sample_dir, "documents")
    }
    predictions = collect_dicts(document_languages(spark, sample_dir))
    assert [r["held_out"] for r in predictions] == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in sorted(lang_by_id)
    ]
    assert (
        np.mean(
            [
                r["lang_pred"] == lang_by_id[r["doc_id"]]
                for r in predictions
                if r["held_out"]
            ]
        )
        >= 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, lang if zlib.crc32(b"%d" % n) % 5 else "leak")
        for n, text, lang in EXAMPLES
    ]
    predictions = document_languages(
        spark, write(spark, tmp_path, "documents", make_documents(spark, rows))
    )
    assert_rows(
        predictions.select("doc_id", "lang_pred"),
        [(n, lang) for n, _, lang in EXAMPLES],
    )
