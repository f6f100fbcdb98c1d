"""A SentencePiece model as a cascade of weighted finite-state transducers.

    text ∘ normaliser ∘ lexicon with byte fallback ∘ grammar

Token ids are the output of the shortest path in the tropical semiring, i.e. the path with the
lowest sum of weights. A unigram model stores its costs in the lexicon and needs no grammar. BPE
scores are merge priorities, which can't be expressed as additive weights. The BPE output is the
unique sequence in which no adjacent pair would have merged differently (Berglund and van der Merwe,
2023), so its grammar has one state per piece and assigns infinite weight to all other pairs.
"""

from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.batches import to_binary_array, flat, delete_elements
from candlemill.llm.piece_model import SPACE_MARK, PieceModel

_SPACE = 0x20
_NO_PIECE = -1

# The epsilon (empty) input label, on which a lexicon state emits its piece.
_PIECE_KEY = ""
_MAX_GRAMMAR_ARCS = 500_000

# The normaliser's state tracks the previous input, classified as space or non-space.
_AFTER_OTHER, _AFTER_SPACE, _AT_START = np.arange(3, dtype=np.uint8)


class Normaliser:
    """A three-state transducer that collapses consecutive spaces and adds a leading space.

    It replaces the model's space marker with a plain space to match the lexicon.
    """

    def __init__(self, model: PieceModel):
        self._writes_prefix = model.adds_prefix
        self._copies_space = np.full(3, True)
        self._copies_space[[_AT_START, _AFTER_SPACE]] = not model.squeezes_spaces
        self._dropped_at_end = " " if model.squeezes_spaces else ""

    def apply(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Normalise the texts and return their concatenated bytes and offsets."""
        data, offsets = flat(texts)
        is_space = data == _SPACE
        states = np.append(_AT_START, np.where(is_space, _AFTER_SPACE, _AFTER_OTHER))
        states[offsets] = _AT_START
        space_indices = np.flatnonzero(is_space)
        collapsed = to_binary_array(
            *delete_elements(
                data, offsets, space_indices[~self._copies_space[states[space_indices]]]
            )
        )
        unescaped = pc.replace_substring(collapsed.view(pa.string()), SPACE_MARK, " ")
        data, offsets = flat(pc.ascii_rtrim(unescaped, self._dropped_at_end))
        text_starts = offsets[:-1][(np.diff(offsets) > 0) & self._writes_prefix]
        return np.insert(data, text_starts, _SPACE), offsets + np.searchsorted(
            text_starts, offsets
        )


class MergeGrammar(dict):
    """Arc weights between pairs of pieces, computed lazily and cached."""

    def __init__(self, model: PieceModel):
        self._costs = {
            piece: -model.scores[piece_id] for piece, piece_id in model.pieces.items()
        }
        self._spellings = {piece_id: piece for piece, piece_id in model.pieces.items()}
        self._histories = {}

    def __missing__(self, pair: tuple[int, int]) -> float:
        if len(self) >= _MAX_GRAMMAR_ARCS:
            self.clear()
        self[pair] = weight = (
            0.0 if _NO_PIECE in pair or self._stay_apart(*pair) else inf
        )
        return weight

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Replay both pieces' merges and check that no cross-boundary merge takes priority."""
        left_merges = iter(self._history(left_id))
        right_merges = iter(self._history(right_id))
        (left_cost, _, last), (right_cost, first, _) = next(left_merges), next(
            right_merges
        )
        while True:
            boundary_cost = self._costs.get(last + first, inf)
            if boundary_cost < left_cost and boundary_cost <= right_cost:
                return False
            if left_cost == right_cost == inf:
                return (
                    last == self._spellings[left_id]
                    and first == self._spellings[right_id]
                )
            if left_cost <= right_cost:
                left_cost, _, last = next(left_merges)
            else:
                right_cost, first, _ = next(right_merges)

    def is_reachable(self, piece_id: int) -> bool:
        """Return whether applying BPE merges to a piece's characters produces that piece."""
        return self._history(piece_id)[-1][1] == self._spellings[piece_id]

    def _history(self, piece_id: int) -> list[tuple[float, str, str]]:
        """Return the cost of each of a piece's merges, with the pre-merge first and last symbols."""
        if piece_id not in self._histories:
            symbols = list(self._spellings[piece_id])
            history = []
            while not history or history[-1][0] < inf:
                costs = [self._costs.get(a + b, inf) for a, b in pairwise(symbols)] or [
                    inf
                ]
                merge_pos = costs.index(min(costs))
                history.append((costs[merge_pos], symbols[0], symbols[-1]))
                symbols[merge_pos : merge_pos + 2] = [
                    "".join(symbols[merge_pos : merge_pos + 2])
                ]
            self._histories[piece_id] = history
        return self._histories[piece_id]


class PieceTransducer:
    """A lexicon trie composed with the grammar. The trie emits a piece on returning to its root."""

    def __init__(self, model: PieceModel):
        self.normaliser = Normaliser(model)
        self._grammar = MergeGrammar(model) if model.merges_pairs else None
        self._byte_ids = model.byte_ids
        self._root = {}
        self._inside_piece = np.zeros((256, 256), bool)
        self._inside_piece[:, 0x80:0xC0] = True
        weights = [0.0]
        for piece, piece_id in model.pieces.items():
            if model.merges_pairs and not self._grammar.is_reachable(piece_id):
                continue
            weights.append(0.0 if model.merges_pairs else -model.scores[piece_id])
            state = self._root
            for character in piece:
                state = state.setdefault(character, {})
            state[_PIECE_KEY] = piece_id, weights[-1]
            for pair in pairwise(piece.encode()):
                self._inside_piece[pair] = True
        self._fallback_weight = max(weights) + 10

    def returns_to_root(self, data: np.ndarray) -> np.ndarray:
        """Flag bytes after which every path is at the root, so both sides encode independently."""
        return ~self._inside_piece.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def shortest_path(self, text: str) -> list[int]:
        """Compose normalised text with the transducer and return the ids on the shortest path.

        One state per position is enough because the grammar allows only one path to each position.
        """
        distances = [0.0] + [inf] * len(text)
        backpointers = [(0, _NO_PIECE)] * len(distances)
        root = self._root
        grammar = self._grammar
        fallback = self._fallback_weight
        for start, character in enumerate(text):
            distance = distances[start]
            prev_id = backpointers[start][1]
            state, end = root.get(character), start + 1
            if (
                state is None or _PIECE_KEY not in state
            ) and distance + fallback < distances[end]:
                distances[end], backpointers[end] = distance + fallback, (
                    start,
                    _NO_PIECE,
                )
            while state is not None:
                if _PIECE_KEY in state:
                    piece_id, weight = state[_PIECE_KEY]
                    total = distance + weight
                    if total < distances[end] and (
                        grammar is None or not grammar[prev_id, piece_id]
                    ):
                        distances[end], backpointers[end] = total, (start, piece_id)
                state = state.get(text[end]) if end < len(text) else None
                end += 1

        ids, end = [], len(text)
        while end:
            end, piece_id = backpointers[end]
            if piece_id == _NO_PIECE:
                ids += [self._byte_ids[byte] for byte in reversed(text[end].encode())]
            else:
                ids.append(piece_id)
        return ids[::-1]
