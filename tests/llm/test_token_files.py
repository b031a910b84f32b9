"""Test Huffman codes against brute-force search and token files against unchunked tokenization."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haggle.llm import chunks
from haggle.llm.batches import sizes_to_offsets
from haggle.llm.huffman import HuffmanBlockCodec, compute_code_lengths
from haggle.llm.queries import BYTE_TOKENIZER, token_file_round_trip
from haggle.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_dataframe

TOKENIZER = chunks.get_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize(
    "counts",
    [[1, 1, 2, 3, 5, 8, 13], [1000, 1, 1, 1, 1], [4, 4, 4], [1, 30, 900, 27_000, 1, 9]],
)
@pytest.mark.parametrize("max_bits", [3, 4])
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    min_cost = min(
        np.dot(counts, lengths)
        for lengths in candidates
        if sum(0.5**bits for bits in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), max_bits)
    assert (
        np.dot(counts, lengths) == min_cost
        and lengths.max() <= max_bits
        and (0.5**lengths).sum() == 1
    )


def test_code_lengths_for_zero_one_or_too_many_symbols():
    assert compute_code_lengths(np.array([0, 0]), 4).tolist() == [0, 0]
    assert compute_code_lengths(np.array([0, 7]), 4).tolist() == [0, 1]
    with pytest.raises(ValueError):
        compute_code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    # Token IDs 1, 0, 2 and 3 map to codes 0, 10, 110 and 111.
    codec = HuffmanBlockCodec(np.array([2, 1, 3, 3], np.uint8), block_ids=2)
    data, offsets, checkpoints = codec.encode(
        np.array([0, 1, 2, 3, 3]), np.array([0, 4, 5])
    )
    assert data.tolist() == [0b10_0_110_11, 0b1_0000000, 0b111_00000]
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 3], [0, 3, 0])


@pytest.mark.parametrize("max_bits", [6, 25])
def test_decodes_documents_and_individual_blocks(max_bits):
    codec = HuffmanBlockCodec(
        compute_code_lengths(2 ** np.arange(40), max_bits), block_ids=16
    )
    sizes = np.array([1000, 0, 1, 16, 17, 333])
    ids = np.random.default_rng(0).integers(40, size=sizes.sum())
    data, offsets, checkpoints = codec.encode(ids, sizes_to_offsets(sizes))
    assert codec.decode(data, offsets, checkpoints, sizes).tolist() == ids.tolist()
    assert (
        codec.decode_blocks(data, checkpoints[[7]], np.array([16])).tolist()
        == ids[112:128].tolist()
    )


def test_sample_corpus_round_trip_matches_reference_tokenizer(
    spark, data_dir, library_ids
):
    rows = sorted(
        read_sample_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = [np.array(library_ids(row["text"]), "<u4") for row in rows]
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row["doc_id"], start, len(ids), zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]
    assert_rows_equal(token_file_round_trip(spark, data_dir), expected)


def test_chunking_preserves_token_ids(spark, tmp_path, library_ids):
    rng = random.Random(0)
    fragments = [
        *"  \n\r\t\x00\x0b\x1f\x85\xa0\u2003\u3000'ast1.é×漢",
        "'s",
        "'ll",
        "the",
        "\n\n",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    write_token_files(make_documents(spark, texts), str(tmp_path / "ids"), TOKENIZER, 2)
    stored_rows = (
        read_token_files(spark, str(tmp_path / "ids")).select("doc_id", "ids").collect()
    )
    assert dict(stored_rows) == dict(enumerate(map(library_ids, texts)))


def test_edge_case_rows_are_written_in_order_and_orphan_files_are_ignored(
    spark, tmp_path, library_ids
):
    path = tmp_path / "token files"
    write_token_files(
        with_conflicting_columns(
            make_dataframe(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
        ),
        str(path),
        TOKENIZER,
        2,
        block_ids=64,
    )
    stored_bytes = sum(file.stat().st_size for file in path.glob("ids/*.bin"))
    # Simulate a partial file left by a task attempt on a lost executor.
    (path / "ids" / "shard-000000-lost.bin").write_bytes(b"half a file")

    rows = read_token_files(spark, str(path)).orderBy("start").collect()
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in rows],
        [(row[0], library_ids(row[1])) for row in make_edge_case_rows()],
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(row[0] for row in make_edge_case_rows() if row[0] is not None),
    ]
    *starts, total_tokens = accumulate((row.n_tokens for row in rows), initial=0)
    assert [row.start for row in rows] == starts and stored_bytes < 1.2 * total_tokens
    selected_rows = [rows[3], rows[9], rows[-1]]
    assert_rows_equal(
        read_token_files(
            spark, str(path), F.col("start").isin([row.start for row in selected_rows])
        ),
        selected_rows,
    )


@pytest.mark.parametrize("flood", [None, 500])
def test_skewed_doc_id_is_split_across_files(spark, tmp_path, flood):
    rows = [
        (doc_id if doc_id % 2 else flood, "word", None, None, None)
        for doc_id in range(4000)
    ]
    write_token_files(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        str(tmp_path / "ids"),
        TOKENIZER,
        2,
    )
    file_sizes = [file.stat().st_size for file in tmp_path.glob("ids/ids/*.bin")]
    assert max(file_sizes) < 0.3 * sum(file_sizes)
    stored_rows = (
        read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    )
    assert [row.doc_id or 0 for row in stored_rows] == sorted(
        row[0] or 0 for row in rows
    )


def test_write_accepts_empty_input_and_rejects_existing_path_or_unsupported_tokenizer(
    spark, tmp_path
):
    docs = make_dataframe(spark, [], DOCUMENTS_SCHEMA)
    path = str(tmp_path / "ids")
    write_token_files(docs, path, TOKENIZER, 2)
    assert read_token_files(spark, path).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(docs, path, TOKENIZER, 2)
    with pytest.raises(ValueError):
        write_token_files(
            docs, f"{path}2", chunks.get_tokenizer_path("word_bpe_49k.json"), 2
        )
