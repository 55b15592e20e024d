"""Character-level probabilistic automata for credentials, learned by state merging.

Implements ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the examples, then merge
each state into an earlier one whose suffix distribution is compatible under a Hoeffding test.
"""

import math
import string
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np

# Character classes let the model generalize to unseen characters when training data is sparse.
_CHAR_CLASSES = (
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    "+/_.=-",
)
_CHAR_TO_SYMBOL = {char: symbol for symbol, char in enumerate("".join(_CHAR_CLASSES))}
OTHER = len(_CHAR_TO_SYMBOL)
END = len(_CHAR_TO_SYMBOL) + 1
SYMBOLS = len(_CHAR_TO_SYMBOL) + 2
_CLASS_MEMBERSHIP = np.repeat(
    np.eye(len(_CHAR_CLASSES) + 2), [*map(len, _CHAR_CLASSES), 1, 1], axis=0
)


def encode_symbols(value: str) -> list[int]:
    """Encode `value` as a list of symbol IDs terminated by `END`."""
    return [*(_CHAR_TO_SYMBOL.get(char, OTHER) for char in value), END]


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton with a cost in bits and a transition for each state and symbol."""

    costs: list[list[float]]
    successors: list[list[int]]
    start: int = 0

    def bits(self, word: Iterable[int]) -> float:
        """Return the negative log2 probability of a sequence produced by `encode_symbols`."""
        return self.read(word, self.start)[0]

    def read(self, word: Iterable[int], state: int) -> tuple[float, int]:
        """Consume `word` starting from `state` and return its cost in bits and the final state."""
        total_bits = 0.0
        for symbol in word:
            total_bits += self.costs[state][symbol]
            state = self.successors[state][symbol]
        return total_bits, state

    def given_length(self) -> "Automaton":
        """Return a copy for known-length input: `END` costs 0 and the rest are renormalized."""
        costs = np.array(self.costs)
        costs += np.log2(np.exp2(-costs[:, :END]).sum(axis=1, keepdims=True))
        costs[:, END] = 0
        return Automaton(costs.tolist(), self.successors, self.start)


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build a bigram automaton from `counts[previous, next]` with add-one (Laplace) smoothing."""
    costs = np.log2((counts.sum(axis=1, keepdims=True) + SYMBOLS) / (counts + 1))
    return Automaton(costs.tolist(), [list(range(SYMBOLS))] * SYMBOLS, END)


@dataclass(eq=False)
class _State:
    counts: Counter[int] = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)

    def tally(self) -> np.ndarray:
        return np.bincount(list(self.counts), list(self.counts.values()), SYMBOLS)


def infer_automaton(examples: Iterable[str], significance: float = 0.01) -> Automaton:
    """Learn an automaton from one or more `examples`. A lower `significance` merges more states."""
    root = _State()
    for example in examples:
        state = root
        for symbol in encode_symbols(example):
            state.counts[symbol] += 1
            if symbol != END:
                state = state.children.setdefault(symbol, _State())

    tolerance = math.sqrt(math.log(2 / significance) / 2)
    state_ids = {root: 0}
    while frontier := [
        (parent.counts[symbol], -parent_id, symbol, parent)
        for parent, parent_id in state_ids.items()
        for symbol, child in parent.children.items()
        if child not in state_ids
    ]:
        *_, symbol, parent = max(frontier)
        child = parent.children[symbol]
        # A low-count state is compatible with any state. Try its parent, the best guess, first.
        merge_target = next(
            (
                s
                for s in (parent, *state_ids)
                if _are_states_compatible(s, child, tolerance)
            ),
            None,
        )
        if merge_target is None:
            state_ids[child] = len(state_ids)
        else:
            parent.children[symbol] = merge_target
            _merge_states(merge_target, child)
    return Automaton(
        [_compute_symbol_costs(s) for s in state_ids],
        [_build_transitions(s, state_ids) for s in state_ids],
    )


def _are_states_compatible(state: _State, subtree: _State, tolerance: float) -> bool:
    """Check that symbol and class frequencies agree for both states and along all shared paths."""
    stack = [(state, subtree)]
    while stack:
        left, right = stack.pop()
        bound = tolerance * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5)
        if bound < 1:
            freq_diffs = (
                left.tally() / left.counts.total()
                - right.tally() / right.counts.total()
            )
            if (
                max(abs(freq_diffs).max(), abs(freq_diffs @ _CLASS_MEMBERSHIP).max())
                > bound
            ):
                return False
            shared_symbols = left.children.keys() & right.children.keys()
            stack += [
                (left.children[symbol], right.children[symbol])
                for symbol in shared_symbols
            ]
    return True


def _merge_states(state: _State, subtree: _State) -> None:
    stack = [(state, subtree)]
    while stack:
        target, source = stack.pop()
        target.counts.update(source.counts)
        for symbol, child in source.children.items():
            if target.children.setdefault(symbol, child) is not child:
                stack.append((target.children[symbol], child))


def _compute_symbol_costs(state: _State) -> list[float]:
    """Compute symbol costs with Witten-Bell smoothing, backing off to the character class."""
    counts = state.tally()
    total = state.counts.total()
    num_distinct = len(state.counts)
    class_means = _CLASS_MEMBERSHIP @ (
        counts @ _CLASS_MEMBERSHIP / _CLASS_MEMBERSHIP.sum(axis=0)
    )
    prior = (class_means + 1 / SYMBOLS) / (total + 1)
    return np.log2((total + num_distinct) / (counts + num_distinct * prior)).tolist()


def _build_transitions(state: _State, state_ids: dict[_State, int]) -> list[int]:
    """Return the next state ID for each symbol. Unseen symbols use the most frequent transition."""
    fallback = state.children.get(
        max(state.children, key=state.counts.get, default=END), state
    )
    return [
        state_ids[state.children.get(symbol, fallback)] for symbol in range(SYMBOLS)
    ]
