"""Learn the format of strings as a probabilistic automaton, by state merging (ALERGIA; Carrasco and Oncina)."""

from __future__ import annotations

import math
import string
from collections import Counter, deque
from collections.abc import Iterable
from dataclasses import dataclass, field

# Input symbols are character classes, each represented by its first member. Any other character is its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CHAR_TO_CLASS = str.maketrans(
    {member: members[0] for members in _CHAR_CLASSES for member in members}
)
_END_SYMBOL = ""

# Approximate number of character classes in credentials. After an unseen transition, all are equally likely.
_ALPHABET_SIZE = 12


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with start state 0.

    Each state maps character classes and the end symbol to a (next state, log-probability) pair.
    """

    transitions: list[dict[str, tuple[int, float]]]
    log_unseen: list[float]

    @classmethod
    def infer(cls, examples: Iterable[str], significance: float = 0.01) -> Automaton:
        """Traverse the examples' prefix tree breadth-first, merging each state into the first compatible one."""
        root = _build_prefix_tree(examples)
        states = [root]
        queue = deque((root, symbol) for symbol in sorted(root.children))
        while queue:
            parent, symbol = queue.popleft()
            state = parent.children[symbol]
            target = next(
                (
                    other
                    for other in states
                    if _are_compatible(other, state, significance)
                ),
                None,
            )
            if target:
                parent.children[symbol] = target
                queue.extend(
                    edge for edge in _merge_subtree(target, state) if edge[0] in states
                )
            else:
                states.append(state)
                queue.extend((state, symbol) for symbol in sorted(state.children))

        state_ids = {state: state_id for state_id, state in enumerate(states)}
        log_unseen = [-math.log(state.counts.total() + 1) for state in states]
        transitions = [
            {
                symbol: (
                    state_ids[state.children.get(symbol, state)],
                    math.log(count) + unseen_log_prob,
                )
                for symbol, count in state.counts.items()
            }
            for state, unseen_log_prob in zip(states, log_unseen)
        ]
        return cls(transitions, log_unseen)

    def read(self, value: str) -> tuple[float, bool]:
        """Return the log-likelihood of a string's format and whether all its transitions were seen in training."""
        state, log_prob = 0, 0.0
        for position, symbol in enumerate(
            [*value.translate(_CHAR_TO_CLASS), _END_SYMBOL]
        ):
            transition = self.transitions[state].get(symbol)
            if transition is None:
                return (
                    log_prob
                    + self.log_unseen[state]
                    - (len(value) + 1 - position) * math.log(_ALPHABET_SIZE),
                    False,
                )
            state = transition[0]
            log_prob = log_prob + transition[1]
        return log_prob, True


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    children: dict[str, _State] = field(default_factory=dict)


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for symbol in example.translate(_CHAR_TO_CLASS):
            state.counts[symbol] += 1
            state = state.children.get(symbol) or state.children.setdefault(
                symbol, _State()
            )
        state.counts[_END_SYMBOL] += 1
    return root


def _are_compatible(first: _State, second: _State, significance: float) -> bool:
    """Check whether two states, and all pairs of their successors, have the same distribution (Hoeffding test)."""
    scale = math.sqrt(math.log(2 / significance) / 2)
    stack = [(first, second)]
    while stack:
        left, right = stack.pop()
        left_total, right_total = left.counts.total(), right.counts.total()
        bound = scale * (left_total**-0.5 + right_total**-0.5)
        symbols = left.counts.keys() | right.counts.keys()
        if any(
            abs(left.counts[symbol] / left_total - right.counts[symbol] / right_total)
            > bound
            for symbol in symbols
        ):
            return False
        if right_total > scale**2:
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in left.children.keys() & right.children
            ]
    return True


def _merge_subtree(target: _State, subtree: _State) -> list[tuple[_State, str]]:
    """Add a subtree's counts to `target` and its successors. Return the unmatched edges that were reattached."""
    moved_edges, stack = [], [(target, subtree)]
    while stack:
        destination, source = stack.pop()
        destination.counts.update(source.counts)
        for symbol, child in sorted(source.children.items()):
            if symbol in destination.children:
                stack.append((destination.children[symbol], child))
            else:
                destination.children[symbol] = child
                moved_edges.append((destination, symbol))
    return moved_edges
