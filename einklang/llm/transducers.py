"""Compose deterministic weighted finite-state transducers and compile them to transition tables."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition: the next state, output symbol and weight. Weights are summed along a path."""

    state: Hashable
    output: int
    weight: float = 0.0


class Transducer(NamedTuple):
    """A start state and a transition function giving one arc per state and symbol, over a finite state set."""

    start: Hashable
    arc: Callable[[Hashable, int], Arc]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def transition(state: tuple, symbol: int) -> Arc:
        first_arc = first.arc(state[0], symbol)
        second_arc = second.arc(state[1], first_arc.output)
        return Arc(
            (first_arc.state, second_arc.state),
            second_arc.output,
            first_arc.weight + second_arc.weight,
        )

    return Transducer((first.start, second.start), transition)


class TransitionTable(NamedTuple):
    """The next state and weight, indexed by state and symbol. State 0 is the start state."""

    arcs: list[list[tuple[int, float]]]

    @classmethod
    def of(cls, transducer: Transducer, alphabet: Sequence[int]) -> TransitionTable:
        """Build the table of all reachable states. Symbols must be numbered consecutively from 0."""
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        arcs = []
        for state in states:
            outgoing = [transducer.arc(state, symbol) for symbol in alphabet]
            for arc in outgoing:
                if arc.state not in state_ids:
                    state_ids[arc.state] = len(states)
                    states.append(arc.state)
            arcs.append([(state_ids[arc.state], arc.weight) for arc in outgoing])
        return cls(arcs)

    def weights(self, symbols: Iterable[int]) -> Iterator[float]:
        """Run the transducer over the symbols and yield the weight of each transition."""
        state = 0
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            yield weight
