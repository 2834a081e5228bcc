"""Deterministic transducers with lazily built transition tables, and a UTF-8 state machine."""

from collections.abc import Callable, Hashable, Iterable

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()

# Well-formed UTF-8 per table 3-7 of the Unicode Standard: some lead bytes restrict the range of the second byte.
_CONTINUATION = range(0x80, 0xC0)
_SECOND_BYTE_RANGES = {
    b"\xe0": range(0xA0, 0xC0),
    b"\xed": range(0x80, 0xA0),
    b"\xf0": range(0x90, 0xC0),
    b"\xf4": range(0x80, 0x90),
}
_LEAD_BYTES = range(0xC2, 0xF5)


class State(dict):
    """The cached transitions of one state, mapping each input symbol to its output bytes and next state."""

    __slots__ = ("content",)


class LazyTransducer:
    """Computes each transition on first use with ``step(state_key, symbol) -> (output, next_key)`` and caches it.

    The cache is cleared once it exceeds ``most_moves`` transitions, so pathological input can slow processing down but
    memory use stays bounded.
    """

    def __init__(
        self,
        step: Callable[[Hashable, Hashable], tuple[bytes, Hashable]],
        most_moves: int = 1 << 19,
    ):
        self._step, self._most_moves = step, most_moves
        self._states: dict[Hashable, State] = {}
        self.known_moves = 0

    def run(
        self, state_key: Hashable, symbols: Iterable[Hashable]
    ) -> tuple[bytearray, Hashable]:
        """Consume ``symbols`` starting from ``state_key``, and return the output and the key of the final state."""
        state = self._state(state_key)
        buffer = bytearray()
        for symbol in symbols:
            try:
                output, state = state[symbol]
            except KeyError:
                output, state = self._add_move(state, symbol)
            buffer += output
        return buffer, state.content

    def _state(self, state_key: Hashable) -> State:
        if (state := self._states.get(state_key)) is None:
            state = self._states[state_key] = State()
            state.content = state_key
        return state

    def _add_move(self, state: State, symbol: Hashable) -> tuple[bytes, State]:
        if self.known_moves >= self._most_moves:
            while self._states:
                self._states.popitem()[1].clear()
            self.known_moves = 0
        output, next_key = self._step(state.content, symbol)
        transition = state[symbol] = output, self._state(next_key)
        self.known_moves += 1
        return transition


def read_utf8(pending: bytes, data: bytes) -> tuple[bytes, bytes]:
    """Incrementally validate ``data`` as UTF-8, continuing from the incomplete sequence in ``pending``.

    Return the complete characters and any incomplete trailing sequence (up to three bytes). Each maximal subpart of an
    ill-formed sequence becomes one replacement character.
    """
    output = b""
    for byte in data:
        if pending and byte not in _SECOND_BYTE_RANGES.get(pending, _CONTINUATION):
            output, pending = output + REPLACEMENT, b""
        if pending or byte in _LEAD_BYTES:
            pending += bytes([byte])
            if len(pending) == 2 + (pending[0] >= 0xE0) + (pending[0] >= 0xF0):
                output, pending = output + pending, b""
        else:
            output += bytes([byte]) if byte < 0x80 else REPLACEMENT
    return output, pending
