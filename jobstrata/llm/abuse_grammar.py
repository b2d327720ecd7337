"""A weighted finite-state grammar for scoring abusive clauses, composed of five small transducers.

The input is the sequence of word classes in one clause. The insult and threat transducers select one word as the head.
The others scale the path weight: up if the head has a target, down if it is negated or in reported speech. The clause
score is the sum of its path weights, one per head: "you idiot" scores higher than "idiot", "not an idiot" far lower.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

INSULT, THREAT, TARGET, NEGATOR, REPORTER, PAUSE, WORD = CLASSES = (
    "insult",
    "threat",
    "target",
    "negator",
    "reporter",
    "pause",
    "word",
)
_INSULT_HEAD, _THREAT_HEAD = _HEADS = ("insult head", "threat head")


class Arc(NamedTuple):
    """A transition with its next state, output symbol and weight. The weight is 1 unless ``rules`` modify it."""

    state: Hashable
    output: str | None
    weight: float = 1.0
    rules: tuple[str, ...] = ()


class Paths(NamedTuple):
    """Summary of a set of paths: the total weight, plus the weight and rules of the highest-weighted path."""

    weight: float
    heaviest: float
    rules: tuple[str, ...]

    def times(self, weight: float, rules: tuple[str, ...]) -> "Paths":
        """Extend every path by one arc."""
        return Paths(self.weight * weight, self.heaviest * weight, self.rules + rules)

    def plus(self, other: "Paths") -> "Paths":
        """Merge with another set of paths."""
        return Paths(self.weight + other.weight, *max(self[1:], other[1:]))


class Transducer(NamedTuple):
    """A weighted finite-state transducer.

    ``arcs`` returns the transitions for a state and input symbol. ``final`` returns a state's accepting arc, if any.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], Arc | None] = lambda state: Arc(state, None)


@dataclass(frozen=True)
class GrammarWeights:
    """Weight multipliers for each rule, and the scope in words (``reach``) of a negator or threat."""

    insult: float = 1.0
    threat: float = 1.5
    targeted: float = 2.0
    negated: float = 0.05
    reported: float = 0.1
    reach: int = 3


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` to ``second`` and multiplying their weights."""

    def combine(a: Arc, b: Arc) -> Arc:
        return Arc((a.state, b.state), b.output, a.weight * b.weight, a.rules + b.rules)

    def arcs(state: tuple, symbol: str) -> list[Arc]:
        return [
            combine(a, b)
            for a in first.arcs(state[0], symbol)
            for b in second.arcs(state[1], a.output)
        ]

    def final(state: tuple) -> Arc | None:
        a = first.final(state[0])
        b = second.final(state[1])
        return a and b and combine(a, b)

    return Transducer((first.start, second.start), arcs, final)


class ClauseGrammar:
    """The composition of the five transducers, compiled into a transition table over its reachable states."""

    def __init__(self, weights: GrammarWeights = GrammarWeights()):
        composed = reduce(
            compose,
            (
                build(weights)
                for build in (
                    _build_insult_transducer,
                    _build_threat_transducer,
                    _target,
                    _build_negation_transducer,
                    _build_reported_speech_transducer,
                )
            ),
        )
        states, self._arcs = [composed.start], []
        for state in states:
            outgoing = {symbol: composed.arcs(state, symbol) for symbol in CLASSES}
            states += dict.fromkeys(
                arc.state
                for arcs in outgoing.values()
                for arc in arcs
                if arc.state not in states
            )
            indexed = (
                [(states.index(arc.state), arc.weight, arc.rules) for arc in arcs]
                for arcs in outgoing.values()
            )
            self._arcs.append(dict(zip(CLASSES, indexed)))
        self._finals = [composed.final(state) for state in states]

    def read(self, words: Iterable[tuple[str, float]]) -> Paths | None:
        """Return the accepted paths for a clause of (word class, head strength) pairs, or None if there are none."""
        active = {0: Paths(1.0, 1.0, ())}
        for symbol, strength in words:
            next_active = {}
            for state, paths in active.items():
                for dest, weight, rules in self._arcs[state][symbol]:
                    extended = (
                        paths.times(
                            weight * strength if symbol in rules else weight, rules
                        )
                        if rules
                        else paths
                    )
                    next_active[dest] = (
                        extended.plus(next_active[dest])
                        if dest in next_active
                        else extended
                    )
            active = next_active
        candidates = ((paths, self._finals[state]) for state, paths in active.items())
        accepted = [
            paths.times(final_arc.weight, final_arc.rules)
            for paths, final_arc in candidates
            if final_arc
        ]
        return reduce(Paths.plus, accepted) if accepted else None


def _build_insult_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally selects one insult as the head."""

    def arcs(has_head: bool, symbol: str) -> Iterator[Arc]:
        yield Arc(has_head, symbol)
        if symbol == INSULT and not has_head:
            yield Arc(True, _INSULT_HEAD, weights.insult, (INSULT,))

    return Transducer(False, arcs)


def _build_threat_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that optionally selects a threat as the head and requires exactly one head per clause."""

    def arcs(has_head: bool, symbol: str) -> Iterator[Arc]:
        if symbol != _INSULT_HEAD or not has_head:
            yield Arc(has_head or symbol == _INSULT_HEAD, symbol)
        if symbol == THREAT and not has_head:
            yield Arc(True, _THREAT_HEAD, weights.threat, (THREAT,))

    return Transducer(
        False, arcs, lambda has_head: Arc(has_head, None) if has_head else None
    )


def _target(weights: GrammarWeights) -> Transducer:
    """Build a transducer that upweights clauses addressing someone and rejects threats with no nearby target."""

    def arcs(state: tuple[bool, int, int], symbol: str) -> Iterator[Arc]:
        has_target, target_scope, threat_scope = state
        if symbol == TARGET:
            yield Arc((True, 1, 0), symbol)
        elif symbol == _THREAT_HEAD:
            yield Arc((has_target, 0, 0 if target_scope else weights.reach), symbol)
        elif not threat_scope or threat_scope > 1 and symbol != PAUSE:
            yield Arc((has_target, 0, max(threat_scope - 1, 0)), symbol)

    def final(state: tuple[bool, int, int]) -> Arc | None:
        has_target, _, threat_scope = state
        if threat_scope:
            return None
        return (
            Arc(state, None, weights.targeted, ("targeted",))
            if has_target
            else Arc(state, None)
        )

    return Transducer((False, 0, 0), arcs, final)


def _build_negation_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that downweights a head within the scope of a preceding negator. A pause ends the scope."""

    def arcs(scope: int, symbol: str) -> list[Arc]:
        if symbol in _HEADS and scope:
            return [Arc(0, symbol, weights.negated, ("negated",))]
        return [
            Arc(
                {NEGATOR: weights.reach, PAUSE: 0}.get(symbol, max(scope - 1, 0)),
                symbol,
            )
        ]

    return Transducer(0, arcs)


def _build_reported_speech_transducer(weights: GrammarWeights) -> Transducer:
    """Build a transducer that downweights a head anywhere after a reporting verb in the same clause."""

    def arcs(is_reporting: bool, symbol: str) -> list[Arc]:
        if symbol in _HEADS and is_reporting:
            return [Arc(True, symbol, weights.reported, ("reported",))]
        return [Arc(is_reporting or symbol == REPORTER, symbol)]

    return Transducer(False, arcs)
