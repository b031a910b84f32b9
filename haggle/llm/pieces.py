"""SentencePiece encoding and decoding for BPE models, using a backtracking encoder.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that
re-encoding its characters gives the same two pieces. The encoder tries the longest piece at each position, found by
an Aho-Corasick automaton, then tries shorter pieces or backtracks until adjacent pieces are compatible. Each prefix
has only one valid encoding, so dead-end positions are recorded in a bitfield and never revisited.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from haggle.functions.expressions import register_pickle_by_value
from haggle.llm.batches import apply_batch_udf
from haggle.llm.chunks import TOKEN_IDS_TYPE, CachedChunkEncoder, framed, to_id_lists
from haggle.llm.rows import pack_rows, unpack_rows

register_pickle_by_value(__name__)

_PAIR_CACHE_SIZE = 2**18
_MISSING_PIECE_SCORE = float("-inf")


class BacktrackingEncoder:
    """Splits normalised text into the pieces of a BPE model with byte fallback."""

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        self.ids = {model.id_to_piece(piece_id): piece_id for piece_id in normal_ids}
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self.ids.items()
        }
        self._byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self._agree = lru_cache(_PAIR_CACHE_SIZE)(self._merge_apart)

        # The automaton reports matches by end offset, so match in reverse to get them by start offset.
        self._automaton = ahocorasick.Automaton()
        self._shorter = {}
        self._is_joined = np.zeros((256, 256), bool)
        self._is_joined[:, 0x80:0xC0] = True
        for piece in self.ids:
            if prefix := piece[:-1]:
                self._automaton.add_word(piece[::-1], piece)
                while len(prefix) > 1 and prefix not in self.ids:
                    prefix = prefix[:-1]
                self._shorter[piece] = prefix
        self._automaton.make_automaton()
        for left, right in {pair for piece in self.ids for pair in pairwise(piece)}:
            self._is_joined[left.encode()[-1], right.encode()[0]] = True

    def find_cuts(self, data: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points in UTF-8 bytes: character boundaries that no piece can span."""
        return is_text_start | ~self._is_joined.take(
            np.roll(data, 1).astype(np.uint16) << 8 | data
        )

    def _merge_apart(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` gives the same two pieces (best score first, leftmost on ties)."""
        get_score = self._scores.get
        parts = list(left + right)
        boundary = len(left) - 1
        scores = [
            get_score(first + second, _MISSING_PIECE_SCORE)
            for first, second in pairwise(parts)
        ]
        while scores and (best_score := max(scores)) > _MISSING_PIECE_SCORE:
            index = scores.index(best_score)
            if index == boundary:
                return False
            boundary -= index < boundary
            parts[index] += parts.pop(index + 1)
            del scores[index]
            if index:
                scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], _MISSING_PIECE_SCORE
                )
            if index < len(scores):
                scores[index] = get_score(
                    parts[index] + parts[index + 1], _MISSING_PIECE_SCORE
                )
        return len(parts) == 1 + bool(left)

    def split(self, text: str) -> list[str]:
        """Split a text into pieces. Each out-of-vocabulary character becomes its own piece."""
        size = len(text)
        is_compatible = self._agree
        prefixes = self._shorter
        # The longest match at each position is reported first, so reversing lets it overwrite the shorter ones.
        longest_matches = dict(reversed(list(self._automaton.iter(text[::-1]))))
        dead_ends = bytearray(size // 8 + 1)
        pieces = [""]
        start = 0
        piece = longest_matches.get(size - 1) or text[:1]
        while start < size:
            end = start + len(piece)
            if not piece:
                dead_ends[start >> 3] |= 1 << (start & 7)
                start -= len(pieces[-1])
                piece = prefixes.get(pieces.pop(), "")
            elif dead_ends[end >> 3] >> (end & 7) & 1 or not is_compatible(
                pieces[-1], piece
            ):
                piece = prefixes.get(piece, "")
            else:
                pieces.append(piece)
                start = end
                piece = longest_matches.get(size - 1 - end) or text[end : end + 1]
        return pieces[1:]

    def encode(self, text: str) -> list[int]:
        """Encode a text as token IDs, falling back to one ID per UTF-8 byte for out-of-vocabulary characters."""
        ids = []
        for piece in self.split(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            else:
                ids.extend(self._byte_ids[value] for value in piece.encode())
        return ids


@lru_cache(4)
def _validate_bpe_model(proto: bytes) -> None:
    """Reject models, such as unigram models, for which this encoder does not match the sentencepiece library."""
    model = SentencePieceProcessor(model_proto=proto)
    encoder = BacktrackingEncoder(model)
    sample_text = "".join(encoder.ids)
    if not model.is_byte(model.piece_to_id("<0x00>")) or encoder.encode(
        model.normalize(sample_text)
    ) != model.encode(sample_text):
        raise ValueError(
            "The model must be of the BPE type, with byte fallback and without user-defined symbols"
        )


def _decode_batch(model: SentencePieceProcessor, id_arrays: pa.Array) -> pa.Array:
    id_lists = (
        ids.values.drop_null().to_numpy().tolist() if ids.is_valid else []
        for ids in id_arrays
    )
    return pa.array([model.decode(ids) if ids else "" for ids in id_lists], pa.string())


def _make_batch_encoder(proto: bytes, add_start: bool, add_end: bool, round_trip: bool):
    """Build a function that maps texts to structs of token IDs and, optionally, the decoded text."""
    model = SentencePieceProcessor(model_proto=proto)
    encoder = BacktrackingEncoder(model)
    cached_encoder = CachedChunkEncoder(
        encoder.find_cuts,
        lambda chunks: pa.array(list(map(encoder.encode, chunks)), TOKEN_IDS_TYPE),
    )
    special_ids = model.bos_id() if add_start else None, (
        model.eos_id() if add_end else None
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            [model.normalize(text) for text in texts.to_pylist()], pa.string()
        )
        ids = to_id_lists(*framed(*cached_encoder.encode(normalised), *special_ids))
        decoded = (
            _decode_batch(model, ids) if round_trip else pa.nulls(len(ids), pa.string())
        )
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    return encode_batch


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full text, exactly matching the sentencepiece library with sampling disabled.

    With ``round_trip``, the IDs are also decoded into a ``decoded`` column in the same pass. Null text is treated as
    empty and gets only the requested BOS and EOS IDs. Runtime is linear in text length. Every row, including
    duplicates, is encoded within its partition, without a shuffle. Other columns pass through unless their names
    collide with an output column, and empty input gives empty output. The model file is read on the driver and sent
    to the executors.
    """
    proto = Path(model_path).read_bytes()
    _validate_bpe_model(proto)
    result_type = pa.struct({"ids": TOKEN_IDS_TYPE, "decoded": pa.string()})
    pieces = apply_batch_udf(
        partial(_make_batch_encoder, proto, add_start, add_end, round_trip),
        result_type,
        "text",
    )
    output_columns = ("ids", "decoded") if round_trip else ("ids",)
    return unpack_rows(
        pack_rows(docs, pieces=pieces),
        **{name: f"pieces.{name}" for name in output_columns},
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Decode a column of token ID arrays into ``decoded``. Null arrays give empty strings and null IDs are skipped."""
    proto = Path(model_path).read_bytes()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(
            partial(_decode_batch, SentencePieceProcessor(model_proto=proto)), batches
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))
