"""Test the backtracking encoder against the SentencePiece library."""

import random
from hashlib import sha256

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from haggle.llm import chunks
from haggle.llm.pieces import BacktrackingEncoder, decode_pieces, encode_pieces
from haggle.llm.queries import PIECE_MODEL, piece_round_trip
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe, get_physical_plan

MODEL_PATH = chunks.get_tokenizer_path(PIECE_MODEL)
MODEL = SentencePieceProcessor(model_file=MODEL_PATH)


def test_encodes_concatenated_pieces_repeats_and_merge_ties_with_cache_overflow(
    monkeypatch,
):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 50_000)
    encoder = BacktrackingEncoder(MODEL)
    rng = random.Random(0)
    pieces = list(encoder.ids)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 6))) for _ in range(10_000)]
    texts += [
        "".join(rng.choices(" aeinrst=-*\r\n😀\U0010fffd", k=40)) for _ in range(3000)
    ]
    texts += [char * length + "x" for char in " =-.a" for length in range(70)] + [
        "ab" * 50_000
    ]
    cached_encoder = chunks.CachedChunkEncoder(
        encoder.find_cuts,
        lambda chunk_texts: pa.array(
            map(encoder.encode, chunk_texts), chunks.TOKEN_IDS_TYPE
        ),
    )
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        normalised = list(map(MODEL.normalize, batch))
        assert list(map(encoder.encode, normalised)) == MODEL.encode(batch)
        assert chunks.to_id_lists(
            *cached_encoder.encode(pa.array(normalised))
        ).to_pylist() == MODEL.encode(batch)


def test_cached_encoder_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(chunks, "hash", len, raising=False)
    encoder = BacktrackingEncoder(MODEL)
    cached_encoder = chunks.CachedChunkEncoder(
        encoder.find_cuts,
        lambda chunk_texts: pa.array(
            map(encoder.encode, chunk_texts), chunks.TOKEN_IDS_TYPE
        ),
    )
    for text in map(prose, range(5)):
        assert cached_encoder.encode(pa.array([MODEL.normalize(text)]))[
            0
        ].tolist() == MODEL.encode(text)


def test_sample_corpus_round_trip_matches_sentencepiece(spark, data_dir):
    def build_expected_row(row: dict) -> tuple:
        ids = MODEL.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), MODEL.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert_rows_equal(
        piece_round_trip(spark, data_dir),
        map(build_expected_row, read_sample_rows(data_dir, "documents")),
    )


def test_edge_case_round_trip_preserves_columns_without_shuffle(spark):
    docs_df = with_conflicting_columns(
        make_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
    )
    encoded_df = encode_pieces(docs_df, MODEL_PATH, add_start=True, round_trip=True)
    expected = [
        MODEL.encode(row[1] or "", add_bos=True, add_eos=True)
        for row in make_edge_case_rows()
    ]
    for result_df in (encoded_df, decode_pieces(encoded_df, MODEL_PATH)):
        assert_rows_equal(
            result_df.select("ids", "decoded"),
            [(ids, MODEL.decode(ids)) for ids in expected],
        )
    assert_conflicting_columns_preserved(encoded_df)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_encode_and_decode_handle_empty_and_null_input(spark):
    assert encode_pieces(
        make_dataframe(spark, [], DOCUMENTS_SCHEMA), MODEL_PATH
    ).isEmpty()
    assert (
        encode_pieces(
            make_dataframe(spark, [(None,) * 5], DOCUMENTS_SCHEMA),
            MODEL_PATH,
            add_end=False,
        )
        .first()
        .ids
        == []
    )
    ids_df = make_dataframe(spark, [(None,), ([],), ([None, 264],)], "ids ARRAY<INT>")
    assert [row.decoded for row in decode_pieces(ids_df, MODEL_PATH).collect()] == [
        "",
        "",
        "a",
    ]
