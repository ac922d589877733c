"""Byte-pair encoding (BPE) as a finite-state transducer, and a streaming UTF-8 decoder.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is one. This defines a
nondeterministic transducer over candidate token boundaries. Its deterministic form tracks all candidate tokenizations
at once and emits their common prefix, with a lookahead bounded by the vocabulary. See
Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketflow.llm.texts import TextBatch, ranges

Tokens = tuple[int, ...]

# The alphabet is the 256 byte values plus an end-of-piece symbol, which flushes a state's pending bytes.
_END, _SYMBOLS = 256, 257
_LONG_PIECE = 48

# Valid UTF-8 continuation byte ranges for each range of lead bytes (RFC 3629).
_TAIL = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_TAIL,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _TAIL)),
    (range(0xE1, 0xED), (_TAIL, _TAIL)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _TAIL)),
    (range(0xEE, 0xF0), (_TAIL, _TAIL)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _TAIL, _TAIL)),
    (range(0xF1, 0xF4), (_TAIL, _TAIL, _TAIL)),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _TAIL, _TAIL)),
)
_EXPECTED_AFTER = {
    lead: tail_ranges for leads, tail_ranges in _UTF8_SEQUENCES for lead in leads
}


class Transducer:
    """Deterministic BPE transducer for a vocabulary. Each state represents the bytes read but not yet emitted.

    The full transducer is too large to materialize, so states and transitions are built lazily and cached.
    The cache is reset at ``max_transitions``, which bounds memory use without affecting results.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], max_transitions: int = 600_000
    ) -> None:
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spelling = {rank: token for token, rank in ranks.items()}
        self._token_starts = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._tokens = pa.array(list(ranks), pa.large_binary())
        self._token_ranks = np.array(list(ranks.values()))
        self._forget()

    def __len__(self) -> int:
        """Return the number of cached transitions."""
        return len(self._targets)

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(map(len, self._pending))

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs. A piece that is in the vocabulary maps directly to its token."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        tokens, state = [], 0
        for symbol in chain(piece, [_END]):
            if len(self._targets) >= self._max_transitions:
                [state] = self._forget([state])
            transition = self._transition(state * _SYMBOLS + symbol)
            tokens += self._emitted[
                self._emitted_bounds[transition] : self._emitted_bounds[transition + 1]
            ]
            state = self._targets[transition]
        return tokens

    def encode_all(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode a batch of pieces, returning a token array and each piece's start and end offsets in it.

        Encoding is vectorized across pieces of up to ``_LONG_PIECE`` bytes, one byte position at a time.
        """
        texts = TextBatch.of(pieces)
        vocab_index = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        starts = texts.bounds[:-1]
        lengths = np.diff(texts.bounds)
        tokens = np.empty(len(texts.data), np.int32)
        ends = starts + (vocab_index >= 0)
        tokens[starts[vocab_index >= 0]] = self._token_ranks[
            vocab_index[vocab_index >= 0]
        ]
        for i in np.flatnonzero((vocab_index < 0) & (lengths > _LONG_PIECE)):
            encoded = self.encode(pieces[i].as_py())
            ends[i] += len(encoded)
            tokens[starts[i] : ends[i]] = encoded

        active = np.flatnonzero(
            (vocab_index < 0) & (lengths <= _LONG_PIECE) & (lengths > 0)
        )
        states = np.zeros(len(active), np.int64)
        offset = 0
        while len(active):
            has_more = offset < lengths[active]
            symbols = np.where(
                has_more,
                texts.data.take(starts[active] + offset, mode="clip"),
                np.int64(_END),
            )
            states, n_emitted, emitted = self._step(states, symbols)
            tokens[ranges(ends[active], n_emitted)] = emitted
            ends[active] += n_emitted
            active = active[has_more]
            states = states[has_more]
            offset = offset + 1
        return tokens, starts, ends

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply a batch of transitions, returning the target states, emitted token counts and emitted tokens."""
        if len(self._targets) + len(states) > self._max_transitions:
            states = np.array(self._forget(states.tolist()))
        keys = states * _SYMBOLS + symbols
        slots = keys % len(self._keys)
        transitions = np.frombuffer(self._numbers, np.int32)[slots]
        misses = np.flatnonzero(np.frombuffer(self._keys, np.int64)[slots] != keys)
        transitions[misses] = list(map(self._transition, keys[misses].tolist()))

        bounds = np.frombuffer(self._emitted_bounds, np.int64)
        starts = bounds[transitions]
        n_emitted = bounds[transitions + 1] - bounds[transitions]
        emitted = np.frombuffer(self._emitted, np.int64)[ranges(starts, n_emitted)]
        return np.frombuffer(self._targets, np.int64)[transitions], n_emitted, emitted

    def _forget(self, active_states: Sequence[int] = ()) -> list[int]:
        """Reset all caches and return the new IDs of ``active_states``."""
        pending = [self._pending[state] for state in active_states]
        self._pending, self._states = [b""], {b"": 0}
        self._targets, self._emitted, self._emitted_bounds = (
            array("q"),
            array("q"),
            array("q", [0]),
        )
        # Hash table from (state, symbol) to transition ID, backed by arrays so that NumPy can read it too.
        n_slots = 3 * (self._max_transitions + len(pending)) + 1
        self._keys, self._numbers = (
            array("q", [-1]) * n_slots,
            array("i", [0]) * n_slots,
        )
        self._encodings: dict[bytes, Tokens] = {b"": ()}
        self._neighbours: dict[Tokens, bool] = {}
        return list(map(self._state, pending))

    def _state(self, pending: bytes) -> int:
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        return self._states[pending]

    def _transition(self, key: int) -> int:
        """Return the transition ID for a (state, symbol) key, building the transition on a cache miss."""
        slot = key % len(self._keys)
        while self._keys[slot] not in (key, -1):
            slot = (slot + 1) % len(self._keys)
        if self._keys[slot] != key:
            state, symbol = divmod(key, _SYMBOLS)
            buffer = self._pending[state]
            emitted, rest = (
                (self._encoding(buffer), b"")
                if symbol == _END
                else self._agreed(buffer + bytes([symbol]))
            )
            self._keys[slot], self._numbers[slot] = key, len(self._targets)
            self._targets.append(self._state(rest))
            self._emitted.extend(emitted)
            self._emitted_bounds.append(len(self._emitted))
        return self._numbers[slot]

    def _agreed(self, data: bytes) -> tuple[Tokens, bytes]:
        """Return the token prefix common to all possible starts of the last token, and the remaining bytes."""
        candidates = [
            self._encoding(data[:start])
            for start in range(len(data))
            if data[start:] in self._token_starts
        ]
        first = min(candidates)
        last = max(candidates)
        prefix_len = 0
        while prefix_len < len(first) and first[prefix_len] == last[prefix_len]:
            data = data[len(self._spelling[first[prefix_len]]) :]
            prefix_len += 1
        return first[:prefix_len], data

    def _encoding(self, data: bytes) -> Tokens:
        """Return the unique valid tokenization with a token boundary at the end of ``data``."""
        tokens = self._encodings.get(data)
        if tokens is None:
            for start in range(len(data)):
                if data[start:] in self._ranks:
                    tokens = (*self._encoding(data[:start]), self._ranks[data[start:]])
                    if self._is_stable(tokens[-2:]):
                        break
            self._encodings[data] = tokens
        return tokens

    def _is_stable(self, tokens: Tokens) -> bool:
        """Check whether one or two tokens round-trip through BPE merging (lowest rank first, then leftmost)."""
        if tokens not in self._neighbours:
            token_bytes = [self._spelling[token] for token in tokens]
            parts = [bytes([byte]) for byte in b"".join(token_bytes)]
            while merges := [
                (self._ranks[pair], index)
                for index, pair in enumerate(map(bytes.__add__, parts, parts[1:]))
                if pair in self._ranks
            ]:
                index = min(merges)[1]
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._neighbours[tokens] = parts == token_bytes
        return self._neighbours[tokens]


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that buffers an incomplete character until its last byte arrives.

    The state is the expected ranges of the next continuation bytes. Invalid bytes are replaced with U+FFFD.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Decode ``chunk`` and return the characters it completes."""
        data = self._held + chunk
        expected, n_pending = (), 0
        # An incomplete character has at most three bytes, so the last three determine the state.
        for byte in data[-3:]:
            if expected and byte in expected[0]:
                expected, n_pending = expected[1:], n_pending + 1
            else:
                expected = _EXPECTED_AFTER.get(byte, ())
                n_pending = 1
        end = len(data) - n_pending if expected else len(data)
        self._held = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer, returning U+FFFD if the stream ended with an incomplete character."""
        pending, self._held = self._held, b""
        return "\ufffd" if pending else ""
