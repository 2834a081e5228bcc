"""A SentencePiece model as a piece table, with the text pre- and post-processing steps for the lattice."""

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from footfall import filesystem
from footfall.llm.arrays import (
    to_binary_array,
    bounds,
    get_list_offsets,
    to_list_array,
    to_byte_buffer,
)

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

# Merge keys sort in the order BPE applies the merges. From the most significant bit: the rank (20 bits) and position
# (12) of the triggering merge, the step in the resulting chain (9), and the merge's own rank (20) and side (1).
POSITION_UNIT = 1 << 30
MAX_POSITION = 1 << 12
_RANK_UNIT = POSITION_UNIT * MAX_POSITION
_STEP_UNIT = 1 << 21

_Piece = ModelProto.SentencePiece
_UNKNOWN_PENALTY = 10.0
_PAIR_BITS = 22


class PieceModel:
    """A unigram or BPE model. User-defined and unused pieces are not supported because they bypass scoring."""

    def __init__(self, serialised: bytes):
        self._serialised = serialised
        self._proto = ModelProto.FromString(serialised)
        piece_types = [piece.type for piece in self._proto.pieces]
        model_type = self._proto.trainer_spec.model_type
        if model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE) or {
            _Piece.USER_DEFINED,
            _Piece.UNUSED,
        } & set(piece_types):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )
        self.is_bpe = model_type == TrainerSpec.BPE
        self.size = len(piece_types)
        self.unknown_id = piece_types.index(_Piece.UNKNOWN)
        self.first_byte_id = (
            piece_types.index(_Piece.BYTE) if _Piece.BYTE in piece_types else None
        )
        self._scores = {
            piece.piece: piece.score
            for piece in self._proto.pieces
            if piece.type == _Piece.NORMAL
        }
        self.longest_piece = max(map(len, self._scores))
        self.unknown_cost = _UNKNOWN_PENALTY - min(self._scores.values())

    @classmethod
    def load(cls, spark: SparkSession, model_file: str) -> "PieceModel":
        """Load a ``.model`` file from any filesystem that Spark can access."""
        return cls(filesystem.read(spark, model_file))

    def __reduce__(self):
        return PieceModel, (self._serialised,)

    def piece_table(self) -> pa.Table:
        """Return the ``piece``, ``id`` and ``cost`` of every normal piece that can appear in an encoding.

        The cost of a unigram piece is its negated score. BPE scores are only ranks and cannot be summed. BPE always
        applies the earliest possible merge, so it picks the segmentation whose merges, in order of application, are
        lexicographically smallest. The cost of a BPE piece is therefore the list of merges that build it.
        """
        if self.is_bpe:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(
                    sorted(set(self._scores.values()), reverse=True)
                )
            }
            ranks = {
                piece: rank_by_score[score] for piece, score in self._scores.items()
            }
            costs = pa.array(
                [_compute_merge_keys(piece, ranks) for piece in self._scores],
                pa.list_(pa.int64()),
            )
        else:
            costs = pa.array([-score for score in self._scores.values()])
        ids = [
            piece_id
            for piece_id, piece in enumerate(self._proto.pieces)
            if piece.type == _Piece.NORMAL
        ]
        return pa.table(
            {
                "piece": list(self._scores),
                "id": pa.array(ids, pa.int32()),
                "cost": costs,
            }
        ).drop_null()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalise texts and split them into words between characters that are not adjacent in any piece.

        No piece can span such a boundary, so encoding each word separately is equivalent to encoding the whole text.
        """
        normalised = [self._processor.normalize(text) for text in texts.to_pylist()]
        joined = "".join(normalised)
        text_offsets = bounds([len(text) for text in normalised])
        code_points = _to_code_points(joined)
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            _hash_char_pairs(code_points[:-1], code_points[1:])
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        data = np.frombuffer(f"{joined} ".encode(), np.uint8)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        return to_list_array(
            to_binary_array(data, character_starts[word_offsets]).view(pa.string()),
            np.searchsorted(word_offsets, text_offsets),
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words from :meth:`split` with the SentencePiece library, in time roughly linear in word length."""
        return pa.array(
            self._word_processor.encode(words.to_pylist(), num_threads=1),
            pa.list_(pa.int32()),
        )

    def join(self, encoded_words: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
        """Concatenate the ids of each text's words, collapsing consecutive unknown ids into one."""
        ids = encoded_words.flatten().to_numpy()
        offsets = get_list_offsets(encoded_words)[offsets]
        if self.first_byte_id is None:
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self.unknown_id) | (
                ids[:-1] != self.unknown_id
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = bounds(keep_mask)[offsets]
        return to_list_array(ids, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)),
            flat_ids,
            self.unknown_id,
        )
        data, byte_offsets = to_byte_buffer(self._surfaces.take(flat_ids))
        id_offsets, texts = get_list_offsets(ids), []
        for first_index, (start, stop) in zip(
            id_offsets.tolist(), pairwise(byte_offsets[id_offsets].tolist())
        ):
            if start < stop:
                while byte_offsets[first_index + 1] == start:
                    first_index += 1
                start += self._opens_with_added_space[flat_ids[first_index]]
            texts.append(str(data[start:stop], "utf-8", "replace"))
        return pa.array(texts, pa.string())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _word_processor(self) -> SentencePieceProcessor:
        proto = ModelProto.FromString(self._serialised)
        proto.normalizer_spec.precompiled_charsmap = b""
        proto.normalizer_spec.add_dummy_prefix = (
            proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        return SentencePieceProcessor(model_proto=proto.SerializeToString())

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup by character-pair hash, true if no piece contains the pair. A collision only skips a split."""
        separable = np.ones(1 << _PAIR_BITS, bool)
        left_chars, right_chars = (
            "".join(piece[side] for piece in self._scores)
            for side in (slice(-1), slice(1, None))
        )
        separable[
            _hash_char_pairs(_to_code_points(left_chars), _to_code_points(right_chars))
        ] = False
        return separable

    @cached_property
    def _surfaces(self) -> pa.Array:
        def to_surface_bytes(piece: _Piece) -> bytes:
            if piece.type == _Piece.BYTE:
                return bytes([int(piece.piece[1:-1], 16)])
            if piece.type == _Piece.UNKNOWN:
                return self._proto.trainer_spec.unk_surface.encode()
            return (
                b""
                if piece.type == _Piece.CONTROL
                else piece.piece.replace(SPACE_SYMBOL, " ").encode()
            )

        return pa.array(map(to_surface_bytes, self._proto.pieces), pa.large_binary())

    @cached_property
    def _opens_with_added_space(self) -> list[bool]:
        has_dummy_prefix = self._proto.normalizer_spec.add_dummy_prefix
        return [
            has_dummy_prefix and piece.piece.startswith(SPACE_SYMBOL)
            for piece in self._proto.pieces
        ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_char_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA6B)) >> (
        32 - _PAIR_BITS
    )


def _compute_merge_keys(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the keys of the BPE merges that build ``piece`` at position 0, or None if BPE never builds it.

    Merges are applied by rank, then left to right. A merge that only becomes possible after its rank and position have
    been passed is applied immediately, as the next step of a chain.
    """
    boundaries, keys = list(range(len(piece) + 1)), []
    trigger_key, step, previous_start = -1, 0, 0
    while len(boundaries) > 2:
        spans = zip(boundaries, boundaries[1:], boundaries[2:])
        candidates = [
            (ranks[piece[start:stop]], start, mid)
            for start, mid, stop in spans
            if piece[start:stop] in ranks
        ]
        if not candidates:
            return None
        rank, start, mid = min(candidates)
        if (merge_key := rank * _RANK_UNIT + start * POSITION_UNIT) > trigger_key:
            trigger_key, step = merge_key, 0
            keys.append(trigger_key)
        else:
            step += 1
            keys.append(
                trigger_key + step * _STEP_UNIT + 2 * rank + (start == previous_start)
            )
        previous_start = start
        boundaries.remove(mid)
    return keys
