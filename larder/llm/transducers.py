"""Compose deterministic weighted finite-state transducers and compile them to transition tables."""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass

# (next state, output symbol, weight). Weights are summed along a path.
Transition = tuple[Hashable, Hashable, float]
TransitionTable = list[list[tuple[int, Hashable, float]]]


@dataclass(frozen=True)
class Transducer:
    """A state machine that emits one symbol per input symbol. ``step`` maps a state and a symbol to a transition."""

    start: Hashable
    step: Callable[[Hashable, Hashable], Transition]

    def then(self, second: "Transducer") -> "Transducer":
        """Return the composed transducer that feeds this one's output into ``second``."""

        def step(states: tuple[Hashable, Hashable], symbol: Hashable) -> Transition:
            first_state, first_output, first_weight = self.step(states[0], symbol)
            second_state, second_output, second_weight = second.step(
                states[1], first_output
            )
            return (
                (first_state, second_state),
                second_output,
                first_weight + second_weight,
            )

        return Transducer((self.start, second.start), step)

    def tabulate(self, alphabet: Sequence[Hashable]) -> TransitionTable:
        """Build the transition table of reachable states, by state id and ``alphabet`` index. The start state is 0."""
        states = [self.start]
        state_ids = {self.start: 0}
        table = []
        for state in states:
            transitions = [self.step(state, symbol) for symbol in alphabet]
            for next_state, _, _ in transitions:
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
            table.append(
                [
                    (state_ids[next_state], output, weight)
                    for next_state, output, weight in transitions
                ]
            )
        return table
