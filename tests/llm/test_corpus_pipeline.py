"""Test that each stage takes effect and preserves clean documents. The credential is fake."""

import corpus_pipeline
from streamtable.session import materialize_as_parquet
from tests.comparing import assert_rows, collect_tuples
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


def make_document(doc_id, text, lang="soft"):
    return doc_id, text, lang, "somewhere", text and len(text) or 0


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_rows = [
        make_document(n, generate_text(n, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    clean_rows.append(make_document(None, generate_text(50, 30_000, SYLLABLES["soft"])))
    question, filler = (generate_text(seed, 30, SYLLABLES["soft"]) for seed in (51, 52))
    bad_rows_by_stage = {
        "language_id": [
            make_document(100, None),
            make_document(101, "1 + 1"),
            make_document(102, "漢字", None),
        ],
        "near_duplicates": [
            clean_rows[0],
            *[make_document(103, clean_rows[3][1] + suffix) for suffix in ("", " la")],
        ],
        "decontamination": [make_document(105, f"{filler} {question.upper()}")],
    }
    row_with_secret = make_document(106, f"{filler} token=q7Lm2Zx9Rt4Vb8 la", lang=None)
    data_dir = write(spark, tmp_path, "benchmark", [(1, question)])
    docs = make_documents(
        spark, [*clean_rows, row_with_secret, *sum(bad_rows_by_stage.values(), [])]
    )
    schema = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_as_parquet(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "secrets", "n_hit"),
                data_dir,
            ),
            name,
        )
        bad_rows_by_stage.pop(name, None)
        assert docs.dtypes == schema
        remaining_rows = [
            *clean_rows,
            row_with_secret,
            *sum(bad_rows_by_stage.values(), []),
        ]
        assert_rows(docs.select("doc_id"), [row[:1] for row in remaining_rows])
    assert_rows(docs, [*clean_rows, make_document(106, f"{filler} [ASSIGN] la")])
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert collect_tuples(tokens.selectExpr("round_trip AND n_tokens > 0")) == [
        (True,)
    ] * (len(clean_rows) + 1)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write(spark, tmp_path, "benchmark", [])
    assert (
        corpus_pipeline.run(spark, write(spark, tmp_path, "documents", [])).collect()
        == []
    )


def test_downstream_stages_preserve_null_and_empty_texts(spark, sample_dir):
    rows = [(None, None, None, None, None), (1, "", None, None, 0)]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert_rows(stage(spark, make_documents(spark, rows), sample_dir), rows)
    tokens = corpus_pipeline.tokenize(spark, make_documents(spark, rows), sample_dir)
    assert_rows(tokens.select("n_tokens", "round_trip"), [(0, True)] * 2)
