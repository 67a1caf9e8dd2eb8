"""Array-backed SentencePiece vocabulary and the lattice of all segmentations of a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from telemere.llm import arrays
from telemere.llm.texts import Texts

END_NODE = 0

_SPACE_MARK = "▁"
_PROBE_TEXT = " two  spaces, ﬁ, Ａ and \U0001f9ed\n"

# Log-probabilities are quantised to multiples of this value, so their sums are exact and independent of batching.
_RESOLUTION = 2.0**-24


@dataclass(frozen=True)
class Vocabulary:
    """The bytes and log-probability of each piece id, plus a piece trie stored as (state, byte, next state) `steps`."""

    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    steps: np.ndarray
    id_at_state: np.ndarray
    occurs_in_piece: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a lossless model: one with byte fallback, a dummy prefix space and no normalisation.

        BPE models store merge ranks as scores, so their pieces are assigned Zipf probabilities in id order.
        """
        model = SentencePieceProcessor(model_file=path)
        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if model.unk_id() in byte_ids or model.normalize(
            _PROBE_TEXT
        ) != f" {_PROBE_TEXT}".replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{path} is not a lossless model with byte fallback and a dummy prefix"
            )

        ids = range(model.vocab_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        piece_to_id = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in normal_ids
        }
        surfaces = {piece_id: piece for piece, piece_id in piece_to_id.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / np.arange(1, len(normal_ids) + 1)
            scores[normal_ids] = np.log(frequencies / frequencies.sum())
        scores[byte_ids] = scores[normal_ids].min()

        prefixes = sorted(
            {
                piece[:length]
                for piece in piece_to_id
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        occurs_in_piece = np.zeros(1 << 16, bool)
        occurs_in_piece[
            [
                int.from_bytes(prefix[-2:], "big")
                for prefix in prefixes
                if len(prefix) > 1
            ]
        ] = True
        return cls(
            pa.array([surfaces.get(piece_id, b"") for piece_id in ids]),
            scores,
            byte_ids,
            np.array(
                [
                    (states[prefix[:-1]], prefix[-1], states[prefix])
                    for prefix in prefixes[1:]
                ],
                np.int32,
            ),
            np.array([piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32),
            occurs_in_piece,
        )

    def transitions(self) -> np.ndarray:
        """Return the trie as a transition table from (state, byte) to the next state, with 0 for no transition."""
        table = np.zeros(
            (len(self.id_at_state), 256), np.min_scalar_type(len(self.id_at_state))
        )
        table[self.steps[:, 0], self.steps[:, 1]] = self.steps[:, 2]
        return table


class Lattice:
    """A distribution over segmentations, each weighted by the product of its piece probabilities raised to `alpha`.

    Texts are split into *chunks* at boundaries that no piece can cross; chunk i starts at byte `cuts[i]` and node
    `entries[i]`. A node represents a chunk suffix, so identical word endings share nodes. The outgoing edges of node n
    are `offsets[n]:offsets[n + 1]`, longest first. Each edge has a piece id, a length in bytes, a target node and a
    probability conditional on its source node.
    """

    def __init__(
        self,
        texts: Texts,
        vocabulary: Vocabulary,
        transitions: np.ndarray,
        alpha: float,
    ) -> None:
        data = texts.data
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.occurs_in_piece.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[texts.offsets] = True
        self.cuts = np.flatnonzero(is_boundary)
        chunks, inverse = Texts(data, self.cuts).distinct()
        first_bytes, suffix_links, level_offsets, entry_nodes = _build_suffix_tree(
            chunks
        )
        self.entries = entry_nodes[inverse]

        matches = _find_matching_pieces(
            first_bytes, suffix_links, vocabulary, transitions
        )
        self.offsets = arrays.lengths_to_offsets(
            sum(
                np.bincount(nodes, minlength=len(suffix_links)) for nodes, *_ in matches
            )
        )
        self.ids, self.targets, self.lengths = np.empty((3, self.offsets[-1]), np.int32)
        next_slot = self.offsets[:-1].copy()
        for nodes, ids, targets, length in reversed(matches):
            slots = next_slot[nodes]
            (
                self.ids[slots],
                self.targets[slots],
                self.lengths[slots],
                next_slot[nodes],
            ) = (ids, targets, length, slots + 1)
        self._normalise(alpha * vocabulary.scores[self.ids], level_offsets)

    def draw(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by inverse transform sampling."""
        edges = self.offsets.take(nodes)
        active = np.flatnonzero(uniforms > self._cumulative.take(edges))
        while len(active):
            edges[active] = next_edges = edges[active] + 1
            active = active.compress(uniforms[active] > self._cumulative[next_edges])
        return edges

    def _normalise(self, log_weights: np.ndarray, level_offsets: np.ndarray) -> None:
        """Run the backward algorithm, shortest suffixes first, to turn edge weights into conditional probabilities."""
        log_totals = np.zeros(len(self.offsets) - 1)
        degrees = np.diff(self.offsets)
        for low, high in pairwise(level_offsets[1:]):
            edges = slice(self.offsets[low], self.offsets[high])
            edge_starts = self.offsets[low:high] - self.offsets[low]
            path_scores = log_weights[edges] + log_totals[self.targets[edges]]
            max_scores = np.maximum.reduceat(path_scores, edge_starts)
            log_totals[low:high] = max_scores + np.log(
                np.add.reduceat(
                    np.exp(path_scores - max_scores.repeat(degrees[low:high])),
                    edge_starts,
                )
            )
            log_weights[edges] = path_scores - log_totals[low:high].repeat(
                degrees[low:high]
            )

        self.log_probs = (log_weights / _RESOLUTION).round() * _RESOLUTION
        log_complements = np.log(
            np.maximum(-np.expm1(log_weights), np.finfo(float).eps)
        )
        self.log_others = np.where(
            np.repeat(degrees > 1, degrees), log_complements, -np.inf
        )
        self._cumulative, nodes = np.exp(log_weights), np.flatnonzero(degrees > 1)
        for ordinal in range(1, degrees.max()):
            nodes = nodes[degrees[nodes] > ordinal]
            edges = self.offsets[nodes] + ordinal
            self._cumulative[edges] += self._cumulative[edges - 1]
        self._cumulative[self.offsets[2:] - 1] = 1


def _build_suffix_tree(
    chunks: Texts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Assign node ids to the distinct suffixes in order of length, starting with the empty suffix, `END_NODE`.

    Returns each node's first byte, its suffix link (the node left after removing that byte), the node offsets for each
    suffix length, and the node of each full chunk.
    """
    first_bytes = [np.zeros(1, np.int64)]
    suffix_links = [np.zeros(1, np.int64)]
    level_offsets = [0, 1]
    nodes = np.zeros(len(chunks), np.int64)
    active = np.arange(len(chunks))
    lengths = chunks.lengths
    for length in range(1, lengths.max() + 1):
        active = active[lengths[active] >= length]
        keys = nodes[active] << 8 | chunks.data[chunks.offsets[active + 1] - length]
        keys, inverse = np.unique(keys, return_inverse=True)
        nodes[active] = level_offsets[-1] + inverse
        first_bytes.append(keys & 0xFF)
        suffix_links.append(keys >> 8)
        level_offsets.append(level_offsets[-1] + len(keys))
    return (
        np.concatenate(first_bytes),
        np.concatenate(suffix_links),
        np.array(level_offsets),
        nodes,
    )


def _find_matching_pieces(
    first_bytes: np.ndarray,
    suffix_links: np.ndarray,
    vocabulary: Vocabulary,
    transitions: np.ndarray,
) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Walk the trie from all nodes in lockstep and return (nodes, piece ids, targets, length) by ascending length.

    Characters without a piece of their own use byte fallback.
    """
    matches = []
    needs_fallback = np.arange(len(suffix_links)) != END_NODE
    char_lengths = 1 + np.searchsorted([0xC0, 0xE0, 0xF0], first_bytes, "right")
    nodes = np.flatnonzero(needs_fallback)
    targets = nodes
    states = np.zeros(len(nodes), np.int64)
    while len(nodes):
        states = transitions[states, first_bytes[targets]]
        targets = suffix_links[targets]
        length = len(matches) + 1
        ids = vocabulary.id_at_state[states]
        hits = np.flatnonzero(ids >= 0)
        matches.append((nodes[hits], ids[hits], targets[hits], length))
        needs_fallback[nodes[hits]] &= char_lengths[nodes[hits]] != length
        active = np.flatnonzero((states > 0) & (targets != END_NODE))
        nodes = nodes[active]
        targets = targets[active]
        states = states[active]
    nodes = np.flatnonzero(needs_fallback)
    return [
        (nodes, vocabulary.byte_ids[first_bytes[nodes]], suffix_links[nodes], 1),
        *matches,
    ]
