"""Byte-level BPE implemented as two finite-state transducers: bytes to token ids, and token ids to characters.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in isolation, yields the
same two tokens (Berglund et al., "Constructing a BPE Tokenization DFA", 2024). A transducer can therefore hypothesize
token boundaries and validate only adjacent pairs. The determinized transducer tracks all hypotheses at once and emits a
token as soon as they agree on it. It has too many states to precompute, so they are built lazily as the input needs them.
"""

import base64
import struct
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import SparkSession

from footfall import filesystem
from footfall.llm.transducers import REPLACEMENT, LazyTransducer, read_utf8

# Each hypothesis holds its pending (not yet emitted) tokens, followed by the bytes of its current partial token.
Hypotheses = tuple[tuple[bytes, ...], ...]

INITIAL_HYPOTHESES: Hypotheses = ((b"",),)

_INVALID_UTF8_BYTE = b"\xff"
_MAX_CACHED_TOKEN_PAIRS = 1 << 17


class _MergeStage(NamedTuple):
    """One step in merging bytes into a token: the first and last subtokens, and the rank of the next merge."""

    first: bytes
    last: bytes
    next_rank: float


class BytePairModel:
    """BPE model parsed from a rank file. Each line holds a base64-encoded token and its rank, which is also its id.

    Raises:
        ValueError: If any single byte is missing from the vocabulary, which would make some texts impossible to encode.
    """

    def __init__(self, rank_file: bytes):
        self._rank_file = rank_file
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._beginnings = {
            prefix: prefix
            for token in self._ranks
            for prefix in (token[:n] for n in range(len(token)))
        }
        self._stages = cache(self._merge)
        self._stay_apart = lru_cache(_MAX_CACHED_TOKEN_PAIRS)(self._no_merge_across)
        self._encoder, self._decoder = LazyTransducer(self.read_byte), LazyTransducer(
            self._read_id
        )

    @classmethod
    def load(cls, spark: SparkSession, rank_file: str) -> "BytePairModel":
        """Load a ``.tiktoken`` file from any filesystem accessible to Spark."""
        return _get_cached_model(filesystem.read(spark, rank_file))

    def __reduce__(self):
        return _get_cached_model, (self._rank_file,)

    def encode_piece(self, piece: bytes) -> bytes:
        """Encode a piece as little-endian 32-bit ids. Tokens unreachable by merges only match an entire piece."""
        if piece and piece in self._ranks and not self._stages(piece):
            return self._packed([piece])
        output, hypotheses = self._encoder.run(INITIAL_HYPOTHESES, piece)
        return bytes(output) + self._packed(hypotheses[-1][:-1])

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Decode chunks of ids incrementally, yielding the characters completed by each chunk.

        Unknown ids, invalid UTF-8, and an incomplete character at the end of the last chunk are replaced with U+FFFD.
        """
        pending_bytes = b""
        for ids in chunks:
            output, pending_bytes = self._decoder.run(pending_bytes, ids)
            yield output.decode()
        if pending_bytes:
            yield REPLACEMENT.decode()

    def read_byte(self, hypotheses: Hypotheses, byte: int) -> tuple[bytes, Hypotheses]:
        """Advance the encoder by one byte. Encodings are unique, so exactly one hypothesis can end a token here."""
        next_hypotheses, suffix = [], bytes([byte])
        for *pending_tokens, prefix in hypotheses:
            prefix += suffix
            if prefix in self._beginnings:
                next_hypotheses.append((*pending_tokens, self._beginnings[prefix]))
            if (
                prefix in self._ranks
                and self._stages(prefix)
                and (not pending_tokens or self._stay_apart(pending_tokens[-1], prefix))
            ):
                completed = (*pending_tokens, self._tokens[self._ranks[prefix]], b"")
        next_hypotheses.append(completed)
        common_tokens = commonprefix(
            [hypothesis[:-1] for hypothesis in next_hypotheses]
        )
        return self._packed(common_tokens), tuple(
            hypothesis[len(common_tokens) :] for hypothesis in next_hypotheses
        )

    def _read_id(self, pending_bytes: bytes, token_id: int) -> tuple[bytes, bytes]:
        return read_utf8(pending_bytes, self._tokens.get(token_id, _INVALID_UTF8_BYTE))

    def _packed(self, tokens: list[bytes] | tuple[bytes, ...]) -> bytes:
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _merge(self, token: bytes) -> list[_MergeStage]:
        """Return the merge stages for ``token`` (lowest rank first, then leftmost), or ``[]`` if it is unreachable."""
        parts = [bytes([byte]) for byte in token]
        stages = []
        while len(parts) > 1:
            rank, index = min(
                (self._ranks.get(left + right, inf), i)
                for i, (left, right) in enumerate(pairwise(parts))
            )
            if rank == inf:
                return []
            stages.append(_MergeStage(parts[0], parts[-1], rank))
            parts[index : index + 2] = [self._tokens[rank]]
        return [*stages, _MergeStage(token, token, inf)]

    def _no_merge_across(self, left: bytes, right: bytes) -> bool:
        """Replay the merges of two adjacent tokens and return whether no merge crosses their boundary."""
        left_stages = iter(self._stages(left))
        right_stages = iter(self._stages(right))
        left_stage = next(left_stages)
        right_stage = next(right_stages)
        while True:
            boundary_rank = self._ranks.get(left_stage.last + right_stage.first, inf)
            if (
                boundary_rank < left_stage.next_rank
                and boundary_rank <= right_stage.next_rank
            ):
                return False
            if left_stage.next_rank == right_stage.next_rank == inf:
                return True
            left_stage, right_stage = (
                (next(left_stages), right_stage)
                if left_stage.next_rank <= right_stage.next_rank
                else (left_stage, next(right_stages))
            )


@lru_cache(maxsize=1)
def _get_cached_model(rank_file: bytes) -> BytePairModel:
    """Return the worker's cached model, so that lazily built transducer states are reused across tasks."""
    return BytePairModel(rank_file)
