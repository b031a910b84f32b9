"""Read and write a corpus as binary files of Huffman-coded token ids, in ascending ``doc_id`` order.

Folder layout:

- ``ids/shard-N-*.bin``: the documents' concatenated token ids, encoded by ``huffman.HuffmanBlockCodec``.
- ``index``: one Parquet row per document with its file, byte range, token count and bit-offset checkpoints.
- ``format.json``: the code lengths, block size and token count per shard. It is written last, so a folder
  without it is incomplete.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one attempt.
Orphaned files from lost executors are therefore never read.
"""

import json
import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, compress, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from haggle.functions.expressions import constant_array, register_pickle_by_value
from haggle.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    apply_batch_udf,
    iter_slices,
)
from haggle.llm.chunks import CachedChunkEncoder, framed, to_id_lists
from haggle.llm.huffman import HuffmanBlockCodec, compute_code_lengths
from haggle.session import create_scratch_folder, get_shuffle_partitions
from haggle.sources.folders import HadoopFolder

register_pickle_by_value(__name__)

TOKENS_PER_SHARD = 2**27
_NULL_ID_SENTINEL = -(2**63)
_INDEX_SCHEMA = (
    "doc_id BIGINT, shard INT, file STRING, offset BIGINT, bytes BIGINT, ids_before BIGINT, n_tokens BIGINT, "
    "checkpoints ARRAY<BIGINT>"
)
_CHUNKS_PER_CALL = 200
# Latin, Cyrillic, Chinese and Korean letters, with an optional leading space.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я一-龥가-힣]+")
_OTHER, _LETTER, _SPACE, _BREAK, _WIDE, _UNSURE = range(6)


def _build_byte_classes() -> np.ndarray:
    classes = np.full(256, _WIDE, np.uint8)
    classes[:0x20], classes[0x20], classes[0x21:0x80] = _UNSURE, _SPACE, _OTHER
    classes[list(b"\t\n\r")] = _BREAK
    classes[[code for code in range(0x80) if chr(code).isalpha()]] = _LETTER
    # UTF-8 lead bytes of all non-ASCII whitespace characters.
    classes[[0xC2, 0xE1, 0xE2, 0xE3]] = _UNSURE
    return classes


def _find_word_boundaries(data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
    """Return a mask of positions where text can be split without changing its byte-level pre-tokenization.

    Boundaries fall at the end of a run of ASCII letters and at the last whitespace character before other text.
    That character forms its own chunk unless it is a space.
    """
    classes = np.frombuffer(data.tobytes().translate(_build_byte_classes()), np.uint8)
    prev_classes = np.roll(classes, 1)
    is_content = ((classes <= _LETTER) | (classes == _WIDE)) & ~starts_text
    is_whitespace = (classes == _SPACE) | (classes == _BREAK)
    after_letters = (prev_classes == _LETTER) & (is_whitespace | (classes == _OTHER))
    return (
        after_letters
        | (is_whitespace & np.roll(is_content, -1))
        | ((prev_classes == _BREAK) & is_content)
    )


def _load_byte_level_config(tokenizer_path: str) -> str:
    text = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(text)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain = not (
        config["normalizer"]
        or config["model"].get("dropout")
        or pre_tokenizer.get("add_prefix_space")
    )
    if not (
        is_plain
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return json.dumps(
        config | {"added_tokens": [], "truncation": None, "padding": None}
    )


class _ChunkEncoder:
    """Tokenize text chunks in batches.

    The pre-tokenization regex dominates the runtime, and plain words do not need it. They are instead joined
    with NUL, which never merges with other tokens, and encoded by a copy of the tokenizer with the regex disabled.
    """

    def __init__(self, definition: str):
        self._splitting = Tokenizer.from_str(definition)
        self._merging = Tokenizer(self._splitting.model)
        self._merging.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        vocabulary = self._splitting.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        (separator,) = self._merging.encode("\0").tokens
        self._separator_id = vocabulary[separator]
        self._can_join = sum(separator in token for token in vocabulary) == 1

    def _word_ids(self, words: list[str]) -> np.ndarray:
        ids = np.array(self._merging.encode_batch_fast(["\0".join(words)])[0].ids)
        return ids[ids != self._separator_id]

    def _other_ids(self, chunks: list[str]) -> np.ndarray:
        return np.array(
            self._splitting.encode(
                chunks, is_pretokenized=True, add_special_tokens=False
            ).ids
        )

    def __call__(self, chunks: list[str]) -> pa.Array:
        is_word = np.fromiter(map(_PLAIN_WORD.fullmatch, chunks), bool) & self._can_join
        words = list(compress(chunks, is_word))
        other_chunks = list(compress(chunks, ~is_word))
        id_batches = [
            encode(group[start : start + _CHUNKS_PER_CALL])
            for encode, group in (
                (self._other_ids, other_chunks),
                (self._word_ids, words),
            )
            for start in range(0, len(group), _CHUNKS_PER_CALL)
        ]
        ids = np.concatenate([np.empty(0, np.int64), *id_batches])
        chunk_offsets = sizes_to_offsets(
            list(map(len, map(str.encode, other_chunks + words)))
        )
        encoded = to_id_lists(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )
        return encoded.take(np.argsort(np.argsort(is_word, kind="stable")))


def _make_batch_tokenizer(definition: str, end_id: int, id_type: np.dtype):
    """Return a function that tokenizes a batch of texts, packing each text's token ids into a binary value."""
    encoder = CachedChunkEncoder(_find_word_boundaries, _ChunkEncoder(definition))

    def tokenize(texts: pa.Array) -> pa.Array:
        ids, offsets = framed(*encoder.encode(texts), None, end_id)
        return to_binary_array(ids.astype(id_type), offsets * id_type.itemsize)

    return tokenize


def _iter_token_slices(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple]:
    """Yield (rows, flattened token ids, row offsets) in slices of a few megabytes."""
    for batch in batches:
        for row_slice in iter_slices(batch["ids"]):
            data, offsets = flatten_bytes(batch["ids"][row_slice])
            yield batch[row_slice], data.view(id_type), offsets // id_type.itemsize


def _count_token_frequencies(
    tokenized: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(vocabulary_size, np.int64)
        for _, ids, _ in _iter_token_slices(batches, id_type):
            totals += np.bincount(ids, minlength=vocabulary_size)
        yield pa.record_batch(
            {"id": np.flatnonzero(totals), "uses": totals[totals > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "id BIGINT, uses BIGINT"
    )
    frequencies = (
        partial_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[frequencies["id"].to_numpy()] = frequencies["uses"].to_numpy()
    return counts


def _compute_shard_bounds(tokenized: DataFrame, num_shards: int) -> np.ndarray:
    """Compute the upper ``doc_id`` bound of every shard but the last, using approximate quantiles of that column only."""
    quantiles = constant_array(
        [(shard + 1) / num_shards for shard in range(num_shards)], "double"
    )
    doc_id = F.coalesce("doc_id", F.lit(_NULL_ID_SENTINEL))
    (bounds,) = tokenized.agg(
        F.percentile_approx(doc_id, quantiles, max(10_000, 10 * num_shards))
    ).first()
    return np.array(bounds or [], np.int64)[:-1]


def _huffman_encode(
    tokenized: DataFrame, id_type: np.dtype, code: HuffmanBlockCodec, bounds: np.ndarray
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ids, offsets in _iter_token_slices(batches, id_type):
            data, byte_offsets, checkpoints = code.encode(ids, offsets)
            token_counts = np.diff(offsets)
            doc_ids = rows["doc_id"].fill_null(_NULL_ID_SENTINEL).to_numpy()
            # A hot doc_id that spans several shard boundaries is distributed round-robin across those shards.
            first_shard = np.searchsorted(bounds, doc_ids)
            last_shard = np.searchsorted(bounds, doc_ids, "right")
            columns = {
                "doc_id": rows["doc_id"],
                "shard": (
                    first_shard + np.arange(len(rows)) % (last_shard - first_shard + 1)
                ).astype(np.int32),
                "n_tokens": token_counts,
                "checkpoints": pa.ListArray.from_arrays(
                    sizes_to_offsets(code.blocks(token_counts)), checkpoints
                ),
                "coded": to_binary_array(data, byte_offsets),
            }
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, shard INT, n_tokens BIGINT, checkpoints ARRAY<BIGINT>, coded BINARY"
    return tokenized.mapInArrow(encode, schema)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-qualified URI to a PyArrow filesystem and path."""
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _write_shard(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one task's documents to a new file, and yield their index rows."""
    if (first_batch := next(batches, None)) is None:
        return
    fs, path = _resolve_filesystem(folder)
    filename = f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
    fs.create_dir(path)
    ids_written = 0
    with fs.open_output_stream(f"{path}/{filename}") as stream:
        for batch in chain([first_batch], batches):
            data, offsets = flatten_bytes(batch["coded"])
            token_offsets = ids_written + sizes_to_offsets(batch["n_tokens"].to_numpy())
            columns = {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "file": pa.repeat(filename, len(batch)),
                "offset": stream.tell() + offsets[:-1],
                "bytes": np.diff(offsets),
                "ids_before": token_offsets[:-1],
                "n_tokens": batch["n_tokens"],
                "checkpoints": batch["checkpoints"],
            }
            stream.write(data)
            ids_written = token_offsets[-1]
            yield pa.record_batch(columns)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_bits: int = 18,
    block_ids: int = 256,
) -> None:
    """Tokenize full texts using a byte-level BPE ``tokenizers`` file, and write the token ids to a new folder.

    Every document ends with ``end_id``, so null or empty text produces only that id. Special token strings are
    treated as ordinary text. Rows with a null ``doc_id`` come first, rows with the same ``doc_id`` are all written
    consecutively, and other columns are ignored. Empty input produces a folder that reads back as empty.
    Texts are tokenized once, and only their compressed ids are shuffled. PyArrow must support the path's filesystem.
    """
    spark = docs.sparkSession
    folder = HadoopFolder(docs.sparkSession, path)
    if folder.exists():
        raise FileExistsError(path)
    definition = _load_byte_level_config(tokenizer_path)
    vocabulary_size = (
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    id_type = np.min_scalar_type(vocabulary_size - 1)

    staging_path = f"{create_scratch_folder(spark, 'token-ids')}/ids"
    ids = apply_batch_udf(
        partial(_make_batch_tokenizer, definition, end_id, id_type), pa.binary(), "text"
    )
    docs.select(F.col("doc_id").cast("long"), ids.alias("ids")).write.parquet(
        staging_path, compression="zstd"
    )
    tokenized = spark.read.parquet(staging_path)

    counts = _count_token_frequencies(tokenized, id_type, vocabulary_size)
    code = HuffmanBlockCodec(compute_code_lengths(counts, max_bits), block_ids)
    num_shards = max(
        math.ceil(counts.sum() / TOKENS_PER_SHARD), get_shuffle_partitions(spark)
    )
    encoded = _huffman_encode(
        tokenized, id_type, code, _compute_shard_bounds(tokenized, num_shards)
    )
    sorted_docs = encoded.repartitionById(num_shards, "shard").sortWithinPartitions(
        "doc_id", "coded", "n_tokens"
    )
    sorted_docs.mapInArrow(
        partial(_write_shard, f"{folder.uri}/ids"), _INDEX_SCHEMA
    ).write.parquet(f"{path}/index")

    totals = dict(
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_sizes = [totals.get(shard, 0) for shard in range(num_shards)]
    metadata = {
        "block_ids": block_ids,
        "end_id": end_id,
        "shard_ids": shard_sizes,
        "code_lengths": code.lengths.tolist(),
    }
    folder.write_text("format.json", json.dumps(metadata))


def _iter_read_ranges(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split sorted index rows into groups that each cover one small, contiguous byte range of a single file."""
    shard, offset, size = (
        index[name].to_numpy() for name in ("shard", "offset", "bytes")
    )
    is_boundary = (
        (np.diff(shard) != 0)
        | (np.diff(offset) != size[:-1])
        | (np.diff(offset // SLICE_BYTES) != 0)
    )
    boundaries = [0, *(np.flatnonzero(is_boundary) + 1).tolist(), len(index)]
    return (index[start:stop] for start, stop in pairwise(boundaries) if start < stop)


def _read_ranges(
    folder: str,
    code: HuffmanBlockCodec,
    as_bytes: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entries in chain.from_iterable(map(_iter_read_ranges, batches)):
        token_counts = entries["n_tokens"].to_numpy()
        byte_offsets = sizes_to_offsets(entries["bytes"].to_numpy())
        with fs.open_input_file(f"{path}/{entries['file'][0]}") as stream:
            data = np.frombuffer(
                stream.read_at(byte_offsets[-1], entries["offset"][0].as_py()), np.uint8
            )
        if len(data) < byte_offsets[-1]:
            raise EOFError(f"{entries['file'][0]} is shorter than its index says")
        ids = code.decode(
            data,
            byte_offsets,
            entries["checkpoints"].flatten().to_numpy(),
            token_counts,
        )
        offsets = sizes_to_offsets(token_counts)
        decoded = (
            to_binary_array(ids.astype("<u4"), 4 * offsets)
            if as_bytes
            else to_id_lists(ids, offsets)
        )
        yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
            "ids", decoded
        )


def read_token_files(
    spark: SparkSession,
    path: str,
    predicate: Column | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and ``ids``.

    ``predicate`` filters on the first three columns, and only the bytes of matching documents are read. With
    ``as_bytes``, ``ids`` is a binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    folder = HadoopFolder(spark, path)
    metadata = json.loads(folder.read_text("format.json"))
    code = HuffmanBlockCodec(
        np.array(metadata["code_lengths"], np.uint8), metadata["block_ids"]
    )
    shard_start = constant_array(
        sizes_to_offsets(metadata["shard_ids"]).tolist(), "bigint"
    )[F.col("shard")]
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{path}/index")
        .withColumn("start", shard_start + F.col("ids_before"))
    )
    filtered_index = index if predicate is None else index.filter(predicate)
    sorted_index = filtered_index.repartitionById(
        len(metadata["shard_ids"]), "shard"
    ).sortWithinPartitions("start")
    schema = f"doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
    return sorted_index.mapInArrow(
        partial(_read_ranges, f"{folder.uri}/ids", code, as_bytes), schema
    )
