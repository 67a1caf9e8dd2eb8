"""Sample segmentations without replacement by A* search with Gumbel noise (Maddison et al.; Kool et al.).

Adding independent Gumbel noise to each segmentation's log-probability and taking the top k gives a sample without
replacement. The search draws this noise top-down. A hypothesis is a segmentation prefix, and its priority is the
maximum perturbed score of its completions. One child inherits that priority, so the best hypothesis can be completed
without backtracking. The alternative branches are pushed onto the agenda, with noise truncated at that priority.

The search is vectorized across the texts of a batch, each with its own agenda entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from telemere.llm import arrays
from telemere.llm.lattice import END_NODE, Lattice

_NO_EDGE = -1
_ROOT, _CHOICE, _STEP, _SIBLING = range(4)

# A hypothesis shares the path of the earlier sample `source` up to byte `position`, then branches along `edge`.
_HYPOTHESIS_DTYPE = np.dtype(
    [
        ("text", int),
        ("priority", float),
        ("source", int),
        ("position", int),
        ("edge", int),
    ]
)


@dataclass(frozen=True)
class Samples:
    """One segmentation per text index in `numbers`. Text `numbers[i]` has tokens `ids[offsets[i]:offsets[i + 1]]`."""

    numbers: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray
    log_probs: np.ndarray


class GumbelSearch:
    """Batched sampler. Noise is hashed from a text's seed and byte position, so other texts do not affect it."""

    def __init__(
        self, lattice: Lattice, offsets: np.ndarray, seeds: np.ndarray
    ) -> None:
        self._lattice, self._offsets = lattice, offsets
        self._origins = arrays.mix64(seeds.view(np.uint64)) - offsets[:-1].view(
            np.uint64
        )
        self._stretch_texts = arrays.lengths_to_segment_ids(
            np.diff(np.searchsorted(lattice.cuts, offsets))
        )
        self._paths: list[np.ndarray] = []
        text_ids = np.arange(len(seeds))
        noise = self._gumbels(text_ids, offsets[:-1], _ROOT)
        self._agenda = _make_hypotheses(
            text=text_ids,
            priority=noise,
            source=0,
            position=offsets[:-1],
            edge=_NO_EDGE,
        )

    def top(self, k: int) -> Iterator[tuple[Samples, np.ndarray]]:
        """Yield up to `k` samples per text in rank order, with their log inclusion probabilities.

        The inclusion probability is the probability of exceeding the (k + 1)-th highest perturbed score, or 1 if the
        text has no further segmentations.
        """
        ranked_samples = [
            self._next(remaining) for remaining in range(k, 0, -1) if len(self._agenda)
        ]
        next_best = self._pop()
        thresholds = np.full(len(self._origins), -np.inf)
        thresholds[next_best["text"]] = next_best["priority"]
        for samples in ranked_samples:
            margin = samples.log_probs - thresholds[samples.numbers]
            yield samples, np.where(
                margin < -30, margin, np.log(-np.expm1(-np.exp(margin.clip(-30, 30))))
            )

    def _next(self, remaining: int) -> Samples:
        best = self._pop()
        path = self._complete(best)
        positions = np.flatnonzero(path != _NO_EDGE)
        edges = path[positions].astype(np.intp)
        offsets = np.append(
            np.searchsorted(positions, self._offsets[best["text"]]), len(edges)
        )
        cum_log_probs = np.concatenate([[0], np.cumsum(self._lattice.log_probs[edges])])

        path_ids = arrays.lengths_to_segment_ids(np.diff(offsets))
        prefix_log_probs = cum_log_probs[:-1] - cum_log_probs[offsets[:-1]][path_ids]
        scores = (
            prefix_log_probs
            + self._lattice.log_others[edges]
            + self._gumbels(best["text"][path_ids], positions, _STEP)
        )
        fixed_lengths = (
            np.searchsorted(positions, best["position"] + (best["edge"] != _NO_EDGE))
            - offsets[:-1]
        )
        scores[arrays.concat_ranges(offsets[:-1], fixed_lengths)] = -np.inf
        branch_indices = _top_k_per_segment(scores, offsets, remaining)
        parents = best[path_ids[branch_indices]]
        branch_points = _make_hypotheses(
            text=parents["text"],
            priority=_truncate_gumbels(scores[branch_indices], parents["priority"]),
            source=len(self._paths),
            position=positions[branch_indices],
            edge=edges[branch_indices],
        )
        self._agenda = np.concatenate(
            [
                self._agenda,
                self._siblings(branch_points, prefix_log_probs[branch_indices]),
            ]
        )
        self._paths.append(path)
        return Samples(
            best["text"],
            self._lattice.ids[edges],
            offsets,
            np.diff(cum_log_probs[offsets]),
        )

    def _pop(self) -> np.ndarray:
        agenda = self._agenda[
            np.lexsort([-self._agenda["priority"], self._agenda["text"]])
        ]
        best_indices = arrays.run_offsets(agenda["text"])[:-1]
        self._agenda = np.delete(agenda, best_indices)
        return agenda[best_indices]

    def _complete(self, best: np.ndarray) -> np.ndarray:
        """Extend hypotheses to full segmentations. Return the chosen edge starting at each byte, or `_NO_EDGE`."""
        lattice = self._lattice
        path = np.full(self._offsets[-1], _NO_EDGE, np.int32)
        branches = best[best["edge"] != _NO_EDGE]
        for source, source_path in enumerate(self._paths):
            children = branches[branches["source"] == source]
            starts = self._offsets[children["text"]]
            prefix_positions = arrays.concat_ranges(
                starts, children["position"] - starts
            )
            path[prefix_positions] = source_path[prefix_positions]
        path[branches["position"]] = branches["edge"]

        resume_positions = np.full(len(self._origins), len(path))
        resume_positions[best["text"]] = best["position"]
        resume_positions[branches["text"]] += lattice.lengths[branches["edge"]]
        is_pending = lattice.cuts[:-1] >= resume_positions[self._stretch_texts]
        nodes = np.append(
            lattice.entries[is_pending], lattice.targets[branches["edge"]]
        )
        positions = np.append(
            lattice.cuts[:-1][is_pending], resume_positions[branches["text"]]
        )
        text_ids = np.append(self._stretch_texts[is_pending], branches["text"])
        while len(active := np.flatnonzero(nodes != END_NODE)):
            positions = positions[active]
            text_ids = text_ids[active]
            path[positions] = edges = lattice.draw(
                nodes[active], self._uniforms(text_ids, positions, _CHOICE)
            )
            nodes = lattice.targets[edges]
            positions = positions + lattice.lengths[edges]
        return path

    def _siblings(
        self, branch_points: np.ndarray, prefix_log_probs: np.ndarray
    ) -> np.ndarray:
        """Create a hypothesis for each alternative edge at each branch point.

        A branch point's priority is the maximum priority among its alternatives.
        """
        lattice = self._lattice
        nodes = arrays.find_segment_ids(branch_points["edge"], lattice.offsets)
        counts = lattice.offsets[nodes + 1] - lattice.offsets[nodes] - 1
        siblings = branch_points.repeat(counts)
        edges = arrays.concat_ranges(lattice.offsets[nodes], counts)
        siblings["edge"] = edges + (edges >= siblings["edge"])
        noise = self._gumbels(
            siblings["text"],
            siblings["position"],
            _SIBLING + arrays.concat_ranges(0, counts),
        )
        scores = (
            prefix_log_probs.repeat(counts)
            + lattice.log_probs[siblings["edge"]]
            + noise
        )
        relative_scores = scores - np.maximum.reduceat(
            scores, arrays.lengths_to_offsets(counts)[:-1]
        ).repeat(counts)
        with np.errstate(divide="ignore"):
            siblings["priority"] = _truncate_gumbels(
                scores - np.log(-np.expm1(relative_scores)), siblings["priority"]
            )
        return siblings

    def _uniforms(
        self, text_ids: np.ndarray, positions: np.ndarray, stream_id: np.ndarray | int
    ) -> np.ndarray:
        stream_key = arrays.mix64(
            np.atleast_1d(stream_id + (len(self._paths) << 16)).view(np.uint64)
        )
        bits = arrays.mix64(
            (self._origins[text_ids] + positions.view(np.uint64))
            * arrays.GOLDEN_RATIO_64
            + stream_key
        )
        return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52

    def _gumbels(
        self, text_ids: np.ndarray, positions: np.ndarray, stream_id: np.ndarray | int
    ) -> np.ndarray:
        return -np.log(-np.log(self._uniforms(text_ids, positions, stream_id)))


def _make_hypotheses(**fields: np.ndarray | int) -> np.ndarray:
    hypotheses = np.empty(len(fields["text"]), _HYPOTHESIS_DTYPE)
    for name, values in fields.items():
        hypotheses[name] = values
    return hypotheses


def _truncate_gumbels(scores: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
    """Convert Gumbel samples to samples with the same locations, truncated at `upper_bounds`."""
    return -np.logaddexp(-upper_bounds, -scores)


def _top_k_per_segment(scores: np.ndarray, offsets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest finite scores in each segment.

    Lower scores can be pruned because they would never be popped from the agenda within the remaining draws.
    """
    remaining_scores, top_indices = scores.copy(), []
    for _ in range(k):
        max_scores = np.maximum(
            np.maximum.reduceat(remaining_scores, offsets[:-1]), np.finfo(float).min
        )
        top_indices.append(
            np.flatnonzero(remaining_scores == max_scores.repeat(np.diff(offsets)))
        )
        remaining_scores[top_indices[-1]] = -np.inf
    return np.concatenate(top_indices)
