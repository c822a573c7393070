"""End-to-end tests that each corpus pipeline stage handles its injected cases and preserves the other rows."""

import pytest

import corpus_pipeline
from matinee.llm import queries
from tests.llm import corpus

FIRST_ID = 10**9


def test_each_stage_handles_injected_cases(spark, corpus_folder, tmp_path):
    clean, base, passage = (
        " ".join(corpus.generate_words(seed, size))
        for seed, size in ((1, 50_000), (2, 300), (3, 55))
    )
    unique = [" ".join(corpus.generate_words(seed, 150)) for seed in (4, 5)]
    # Synthetic data: low-quality texts, an exact duplicate, a near-duplicate, and three texts sharing a passage.
    low_quality = ["BUY!! NOW!! " * 80, None, " "]
    texts = [
        clean,
        *low_quality,
        base,
        base,
        f"{base} end",
        f"{unique[0]} {passage}",
        f"{passage}\n{unique[1]}",
        passage,
    ]
    injected_df = corpus.create_documents_df(
        spark, [*texts, clean], [*range(FIRST_ID, FIRST_ID + len(texts)), FIRST_ID]
    )
    null_id_df = corpus.table(
        spark, [(None, " ".join(corpus.generate_words(6, 50)), None, None, None)]
    )
    docs = corpus.add_conflicting_columns(
        queries.read(spark, corpus_folder).union(injected_df).union(null_id_df)
    )
    docs = docs.selectExpr(
        "*",
        "'mine' AS score",
        "'mine' AS kept",
        "'mine' AS copy",
        "'mine' AS n_removed",
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        assert docs.dtypes == input_dtypes
        stage(spark, docs, corpus_folder).write.parquet(f"{tmp_path}/{stage_index}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_index}")
        stage_outputs.append(docs.collect())
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    def get_injected_docs(rows):
        return sorted(
            (row.doc_id - FIRST_ID, row.text)
            for row in rows
            if (row.doc_id or 0) >= FIRST_ID
        )

    assert get_injected_docs(filtered) == [
        (n, texts[n]) for n in (0, 0, 4, 5, 6, 7, 8, 9)
    ]
    assert get_injected_docs(deduplicated) == [(n, texts[n]) for n in (0, 4, 7, 8, 9)]
    assert get_injected_docs(trimmed) == [
        (0, clean),
        (4, base),
        (7, unique[0]),
        (8, unique[1]),
    ]
    assert all(row.n_chars in (None, len(row.text)) for row in trimmed) and None in {
        row.doc_id for row in trimmed
    }
    assert set(mixed) < set(trimmed) and len(mixed) == pytest.approx(
        len(trimmed), rel=0.15
    )
    assert sorted(row.decoded_sha256 for row in encoded) == sorted(
        corpus.sha256(row.text) for row in mixed
    )


def test_restart_reruns_only_incomplete_stages(
    spark, given_folder, tmp_path, monkeypatch
):
    stage_calls = []

    def first_stage(spark, docs, folder):
        stage_calls.append("first")
        return docs.select("doc_id")

    def second_stage(spark, docs, folder):
        stage_calls.append("second")
        if len(stage_calls) == 2:
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, given_folder, str(tmp_path))
    assert corpus_pipeline.run(spark, given_folder, str(tmp_path)).count() == len(
        corpus.given(given_folder)
    )
    assert stage_calls == ["first", "second", "second"]


def test_empty_corpus(spark, tmp_path):
    corpus.create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    corpus.table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and result.columns[:2] == ["doc_id", "n_tokens"]
