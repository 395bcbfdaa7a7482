"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

A text's encoding is the shortest path, in the tropical semiring, through the composition::

    text . normaliser . lexicon . pair_acceptor

The lexicon is the closure of a trie over the bytes of the pieces, with a fallback arc that encodes
any other character as byte pieces. For a unigram model, an arc's weight is the negative log
probability of its piece, and no pair acceptor is needed.

BPE scores are merge ranks, so they cannot be summed as path weights. However, a piece sequence is a
valid BPE tokenization if and only if every adjacent pair is valid on its own (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). For BPE, a final acceptor whose state is the previous
piece therefore gives invalid pairs infinite weight, leaving exactly one path of finite weight.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa

from ledgermart.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    get_bytes_and_offsets,
    balanced_row_ranges,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)
from ledgermart.llm.kernels.piece_model import PieceModel

# Unigram penalty for an unknown character, in nats, relative to the least probable piece.
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 16
_CACHE_BITS = 21

# UTF-8 sequence length by leading byte; 0 for continuation bytes.
_CHARACTER_LENGTH = np.repeat([1, 0, 2, 3, 4], [0x80, 0x40, 0x20, 0x10, 0x10])


class Transducer:
    """SentencePiece encoder. Arc symbols are the pieces, then characters found only inside pieces, then fallback."""

    def __init__(self, model: PieceModel):
        self.model = model
        symbols = [
            *model.pieces,
            *sorted(set("".join(model.pieces)).difference(model.pieces)),
        ]
        self._fallback = len(symbols)
        self._ids = np.full(len(symbols) + 1, -1, np.int32)
        self._ids[: len(model.pieces)] = list(model.pieces.values())
        scores = model.scores[self._ids[: len(model.pieces)]]

        self._neighbours = (
            _BpePairAcceptor(symbols, dict(zip(model.pieces, scores)))
            if model.is_bpe
            else None
        )
        if self._neighbours:
            self._weights = np.where(self._neighbours.can_form, 1.0, np.inf)
        else:
            self._weights = np.where(
                self._ids >= 0,
                -model.scores[self._ids],
                _FALLBACK_PENALTY - scores.min(),
            )

        trie_keys = [symbol.encode() for symbol in symbols]
        self._trie = _Trie(trie_keys)
        self._can_cut = np.tile(_CHARACTER_LENGTH > 0, 256)
        self._can_cut[
            [a << 8 | b for key in trie_keys for a, b in zip(key, key[1:])]
        ] = False

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all texts, and the offset at which each text's ids begin.

        Between two bytes that are never adjacent in any piece, every path returns to the start state.
        Texts are split at these boundaries into segments, roughly words, which are deduplicated before the search.
        """
        normalised = [self.model.normaliser(text) for text in texts]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = lengths_to_offsets([*map(len, normalised)])
        if not len(data):
            return np.zeros(0, np.int32), text_offsets
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary
        batches = (
            distinct[first:last]
            for first, last in balanced_row_ranges(
                get_bytes_and_offsets(distinct)[1], _LATTICE_BYTES
            )
        )
        paths = pa.concat_arrays(
            [self._shortest_paths(*get_bytes_and_offsets(batch)) for batch in batches]
        )
        encoded = paths.take(segments.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
        )

    def _compose(
        self, data: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield lattice arcs as (starts, ends, symbols). ``limits`` holds the end offset of each byte's segment."""
        char_lengths = _CHARACTER_LENGTH[data]
        needs_fallback = char_lengths > 0
        starts = np.flatnonzero(needs_fallback)
        states = np.zeros(len(starts), np.int64)
        length = 0
        while len(starts):
            states = self._trie.step(states, data[starts + length])
            length = length + 1
            symbols = self._trie.symbols[states]
            accepted = np.flatnonzero(symbols >= 0)
            matched = starts[accepted]
            needs_fallback[matched[char_lengths[matched] == length]] = False
            yield matched, matched + length, symbols[accepted]
            active = np.flatnonzero((states > 0) & (starts + length < limits[starts]))
            starts, states = starts[active], states[active]
        starts = np.flatnonzero(needs_fallback)
        yield starts, starts + char_lengths[starts], np.full(
            len(starts), self._fallback
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Return the ids on each segment's shortest path. All lattices are relaxed together, one position at a time."""
        segment_ids = offsets_to_row_ids(offsets)
        starts, ends, symbols = map(
            np.concatenate, zip(*self._compose(data, offsets[segment_ids + 1]))
        )
        depths = ends - offsets[segment_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        symbols = symbols[order]

        # Nodes are byte positions. Node 0 is the shared start node of all segments.
        node_ids = np.arange(len(data))
        node_ids[offsets[:-1]] = 0
        sources = node_ids[starts]
        distance = np.full(len(data) + 1, np.inf)
        best_arc = np.zeros(len(data) + 1, np.int64)
        distance[0], best_symbol = 0, np.full(len(data) + 1, self._fallback)
        layer_offsets = lengths_to_offsets(np.bincount(depths)[1:]).tolist()
        for first, last in zip(layer_offsets, layer_offsets[1:]):
            source = sources[first:last]
            target = ends[first:last]
            symbol = symbols[first:last]
            path_cost = distance[source] + self._weights[symbol]
            if self._neighbours:
                path_cost[~self._neighbours.accepts(best_symbol[source], symbol)] = (
                    np.inf
                )
            np.minimum.at(distance, target, path_cost)
            best = np.flatnonzero(path_cost == distance[target])
            best_arc[target[best]], best_symbol[target[best]] = (
                first + best,
                symbol[best],
            )

        is_on_path = np.zeros(len(data) + 1, bool)
        nodes = offsets[1:]
        while len(nodes):
            is_on_path[nodes] = True
            nodes = sources[best_arc[nodes]]
            nodes = nodes[nodes > 0]
        path = best_arc[is_on_path]
        return self._output(
            data, offsets, starts[path], ends[path], self._ids[symbols[path]]
        )

    def _output(
        self, data, offsets, starts: np.ndarray, ends: np.ndarray, ids: np.ndarray
    ) -> pa.ListArray:
        """Emit the piece id for each piece arc, and one byte fallback id per byte for any other arc."""
        counts = np.where(ids >= 0, 1, ends - starts)
        output_ids = np.repeat(ids, counts)
        output_ids[output_ids < 0] = self.model.byte_ids[
            data[concat_ranges(starts[ids < 0], counts[ids < 0])]
        ]
        return to_list_array(
            output_ids, lengths_to_offsets(counts)[np.searchsorted(starts, offsets)]
        )


class _Trie:
    """A deterministic automaton over bytes, with each state's arcs stored contiguously in a shared table.

    State 0 is both the start state and the target of missing arcs. ``symbols`` holds each state's
    accepted symbol, or -1 for non-accepting states.
    """

    def __init__(self, keys: Sequence[bytes]):
        children, state_symbols = defaultdict(dict), [-1]
        for symbol, key in enumerate(keys):
            state = 0
            for byte in key:
                state = children[state].setdefault(byte, len(state_symbols))
                if state == len(state_symbols):
                    state_symbols.append(-1)
            state_symbols[state] = symbol
        self.symbols = np.array(state_symbols)
        self._base = np.zeros(len(state_symbols), np.int64)

        padding = [(-1, 0)] * 256
        slots = list(padding)
        for state, arcs in children.items():
            self._base[state] = len(slots) - min(arcs)
            slots += [
                (state, arcs.get(byte, 0)) for byte in range(min(arcs), max(arcs) + 1)
            ]
        self._owners, self._targets = np.array(slots + padding, np.int32).T.copy()

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        slots = self._base[states] + data
        return np.multiply(
            self._targets[slots], self._owners[slots] == states, dtype=np.int64
        )


class _BpePairAcceptor:
    """Acceptor for symbol pairs that can be adjacent in BPE output. Arcs are computed lazily.

    Each symbol is stored with the merges that build it from its characters. Replaying the merges of two
    symbols together, highest score first and leftmost on ties, shows whether a merge across their
    boundary would take priority.
    """

    def __init__(self, symbols: Sequence[str], scores: Mapping[str, float]):
        vocab = {symbol: index for index, symbol in enumerate(symbols)}
        self._count = len(symbols) + 1
        shape = (self._count, max(map(len, symbols)))
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first_part, self._last_part = np.full((2, *shape), len(symbols), np.int32)
        self.can_form = np.ones(self._count, bool)
        merge_scores = {self._count**2: -np.inf}
        for index, symbol in enumerate(symbols):
            for step, (parts, score) in enumerate(_iter_merges(symbol, scores)):
                self._first_part[index, step], self._last_part[index, step] = (
                    vocab[parts[0]],
                    vocab[parts[-1]],
                )
                self._next_score[index, step] = score
            self.can_form[index] = len(parts) == 1
            for left, right in (
                (symbol[:split], symbol[split:]) for split in range(1, len(symbol))
            ):
                if left in vocab and right in vocab:
                    merge_scores[vocab[left] * self._count + vocab[right]] = scores[
                        symbol
                    ]
        self._join_pairs = np.array(sorted(merge_scores))
        self._join_scores = np.array(
            [merge_scores[pair] for pair in self._join_pairs.tolist()], np.float32
        )
        self._cache = None

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is valid. Results are cached with their pair in a fixed-size, per-worker table."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1)
        pairs = left * self._count + right
        slots = (left * 0x9E3779B1 + right) & (len(self._cache) - 1)
        entries = self._cache[slots]
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            self._cache[slots[misses]] = entries[misses] = pairs[
                misses
            ] << 1 | self._replay(left[misses], right[misses])
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left, right = (side * self._next_score.shape[1] for side in (left, right))
        while len(pending):
            pairs = self._last_part.take(left).astype(
                np.int64
            ) * self._count + self._first_part.take(right)
            indices = np.searchsorted(self._join_pairs, pairs)
            boundary_score = np.where(
                self._join_pairs[indices] == pairs, self._join_scores[indices], -np.inf
            )
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_valid[pending[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left, right = (left + (left_score >= right_score))[active], (
                right + (left_score < right_score)
            )[active]
            pending = pending[active]
        return is_valid


def _iter_merges(
    text: str, scores: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the parts of ``text`` before each BPE merge with that merge's score, then the final parts with -inf."""
    parts = list(text)
    while True:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        best_score = max(pair_scores, default=-np.inf)
        yield parts, best_score
        if best_score == -np.inf:
            return
        index = pair_scores.index(best_score)
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]
