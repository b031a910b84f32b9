"""Test the pipeline end to end on a synthetic corpus, and each stage on edge-case and empty input."""

import pytest
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import STAGES, run_pipeline
from haggle.llm.chunks import get_tokenizer_path
from haggle.llm.queries import PIECE_MODEL
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import make_dataframe

CLEAN_DOCS = {seed: prose(seed, 300) for seed in range(90)} | {90: prose(90, 3000)}
LOW_QUALITY_DOCS = {100 + i: prose(100 + i).replace(" ", " | ") for i in range(6)} | {
    106: "short",
    107: None,
}
DUPLICATE_DOCS = {110: CLEAN_DOCS[0], 111: CLEAN_DOCS[90] + " again"}
PII_DOCS = {120: f"{prose(120, 300)} someone@example.org"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | PII_DOCS
    rows = [
        (doc_id, text, "en", "cba"[doc_id % 3], len(text or ""))
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in (*range(80), 100, 101, 102)
    ]
    make_dataframe(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{path}/documents.parquet"
    )
    make_dataframe(spark, labels, "doc_id BIGINT, quality INT").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.usefixtures("with_and_without_broadcasts")
def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    encoded = run_pipeline(spark, folder, str(tmp_path / "out")).collect()
    filtered, deduplicated, redacted, mixed = (
        spark.read.parquet(f"{tmp_path}/out/{name}").collect()
        for name, _ in STAGES[:-1]
    )
    assert {
        row.doc_id: row.text for row in filtered
    } == CLEAN_DOCS | DUPLICATE_DOCS | PII_DOCS
    assert {row.doc_id: row.text for row in deduplicated} == CLEAN_DOCS | PII_DOCS
    expected_texts = CLEAN_DOCS | {120: f"{prose(120, 300)} [EMAIL]"}
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)

    word_counts = [
        sum(len(row.text.split()) for row in mixed if row.source == source)
        for source in "abc"
    ]
    assert word_counts == pytest.approx(
        [30_300 * weight / 6 for weight in (1, 2, 3)], abs=1500
    )
    tokenizer = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    assert sorted(row.doc_id for row in encoded) == sorted(row.doc_id for row in mixed)
    assert all(
        row.is_lossless
        and row.ids == tokenizer.encode(expected_texts[row.doc_id], add_eos=True)
        for row in encoded
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    docs = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    result = stage(spark, docs, folder)
    if name == STAGES[-1][0]:
        assert len(result.collect()) == len(make_edge_case_rows())
    else:
        assert result.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result)
    assert stage(spark, docs.limit(0), folder).isEmpty()
