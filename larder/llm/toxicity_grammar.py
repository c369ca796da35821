"""Weighted grammar for abusive clauses, composed from five small transducers over token kinds.

The first two downweight reported speech and negated words. The next two add weight for insults and threats,
scaled by that downweighting. The last adds extra weight when an attack and its target occur in the same clause.
"""

from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple

from larder.llm.transducers import Transition, TransitionTable, Transducer

Kind = IntEnum(
    "Kind",
    "PLAIN INSULT RUDE VIOLENCE INTENT TARGET NEGATION REPORTING QUOTE PAUSE STOP LINE",
    start=0,
)

# Seed lexicon available without training, in English, German, French and Spanish.
# RUDE words are insults only in some contexts.
SEED_WORDS = {
    Kind.INSULT: """
        asshole bastard bitch cretin dumbass idiot idiots imbecile moron morons scumbag
        arschloch dummkopf idioten vollidiot abruti connard crétin imbécile gilipollas idiota imbécil""",
    Kind.RUDE: """
        clown disgusting dumb fool jerk loser losers pathetic scum stupid trash ugly worthless
        abschaum dumm erbärmlich versager minable ordure stupide asqueroso basura estúpido inútil""",
    Kind.VIOLENCE: """
        beat burn destroy die hurt kill murder punch shoot stab strangle
        töten umbringen verprügeln frapper tuer golpear matar""",
    Kind.INTENT: "deserve gonna going hope i'll should we'll will sollte werde werden allons vais vamos voy",
    Kind.TARGET: "you you're your yourself dich dir du euch te toi tu vous eres tú usted",
    Kind.NEGATION: """
        aren't can't didn't doesn't don't isn't never no nobody not shouldn't wasn't won't wouldn't
        kein keine nicht nie jamais pas jamás nunca""",
    Kind.REPORTING: """
        according alleged called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb dit écrit traité dijo escribió llamó""",
}
PUNCTUATION = {
    Kind.QUOTE: '"“”„«»',
    Kind.PAUSE: ",:",
    Kind.STOP: ".!?;",
    Kind.LINE: "\n",
}

INSULT_WEIGHTS = {Kind.INSULT: 1.0, Kind.RUDE: 0.5}
THREAT_WEIGHT = 0.5
# Extra weight for an attack that has a target. Violent words are usually harmless without one.
TARGET_WEIGHTS = {Kind.INSULT: 1.0, Kind.RUDE: 1.0, Kind.VIOLENCE: 2.5}
NEGATION_FACTOR = 0.2
REPORTED_SPEECH_FACTOR = 0.25
# Number of following tokens in the scope of a negation, an intent word or a target.
NEGATION_WINDOW = 2
INTENT_WINDOW = 4
TARGET_WINDOW = 4

CLAUSE_TERMINATORS = (Kind.STOP, Kind.LINE)


class Token(NamedTuple):
    """The symbol passed between transducers: a word's ``kind``, weight multiplier (``force``) and attack flag."""

    kind: Kind
    force: float = 1.0
    attacks: bool = False


@cache
def clause_table() -> TransitionTable:
    """Return the transition table of the composed grammar, indexed by state and :class:`Kind`."""
    stages = [
        Transducer((False, False), _reported_speech_transition),
        Transducer(0, _negation_transition),
        Transducer(None, _insult_transition),
        Transducer(0, _threat_transition),
        Transducer((0, 0, 0.0), _target_transition),
    ]
    return reduce(Transducer.then, stages).tabulate([Token(kind) for kind in Kind])


def _reported_speech_transition(state: tuple[bool, bool], token: Token) -> Transition:
    """Downweight tokens inside quotes (at most to the end of the line) or after a reporting verb in their clause."""
    quoted, reported = state
    quoted = token.kind != Kind.LINE and quoted != (token.kind == Kind.QUOTE)
    reported = (
        token.kind == Kind.REPORTING
        or reported
        and token.kind not in CLAUSE_TERMINATORS
    )
    return (
        (quoted, reported),
        (
            _downweight_token(token, REPORTED_SPEECH_FACTOR)
            if quoted or reported
            else token
        ),
        0.0,
    )


def _negation_transition(reach: int, token: Token) -> Transition:
    """Downweight tokens shortly after a negation. A comma or colon ends the negation's scope."""
    if token.kind == Kind.NEGATION:
        return NEGATION_WINDOW, token, 0.0
    remaining = 0 if token.kind == Kind.PAUSE else _decrement_window(reach, token)
    return remaining, _downweight_token(token, NEGATION_FACTOR) if reach else token, 0.0


def _insult_transition(state: None, token: Token) -> Transition:
    if token.kind in INSULT_WEIGHTS:
        return (
            state,
            token._replace(attacks=True),
            INSULT_WEIGHTS[token.kind] * token.force,
        )
    return state, token, 0.0


def _threat_transition(reach: int, token: Token) -> Transition:
    """Flag a violent word as a threat when it closely follows an intent word."""
    if token.kind == Kind.VIOLENCE and reach:
        return 0, token._replace(attacks=True), THREAT_WEIGHT * token.force
    return (
        INTENT_WINDOW if token.kind == Kind.INTENT else _decrement_window(reach, token),
        token,
        0.0,
    )


def _target_transition(state: tuple[int, int, float], token: Token) -> Transition:
    """Add the target weight once per attack when a target occurs shortly before or after it."""
    target_window, attack_window, pending_weight = state
    if token.kind == Kind.TARGET:
        return (TARGET_WINDOW, 0, 0.0), token, pending_weight
    if token.attacks:
        weight = TARGET_WEIGHTS[token.kind] * token.force
        return (
            ((target_window, 0, 0.0), token, weight)
            if target_window
            else ((0, TARGET_WINDOW, weight), token, 0.0)
        )
    attack_window = _decrement_window(attack_window, token)
    return (
        (
            _decrement_window(target_window, token),
            attack_window,
            pending_weight if attack_window else 0.0,
        ),
        token,
        0.0,
    )


def _decrement_window(reach: int, token: Token) -> int:
    return 0 if token.kind in CLAUSE_TERMINATORS else max(reach - 1, 0)


def _downweight_token(token: Token, factor: float) -> Token:
    return token._replace(force=token.force * factor)
