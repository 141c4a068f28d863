"""A weighted finite-state grammar for abuse detection, composed of five small transducers.

Each transducer consumes one symbol and returns its next state, an output symbol and a weight.
Weights multiply along the cascade. A clause's score is the total weight of the hits it emits,
so "you idiot" scores higher than "idiot", and "she said he is not an idiot" much lower.
"""

import re
from collections.abc import Callable, Hashable, Mapping
from enum import IntEnum, auto


class Symbol(IntEnum):
    """Token classes for words and punctuation, and the events that the transducers emit."""

    OTHER = 0
    CLAUSE_END = auto()
    QUOTE = auto()
    INSULT = auto()
    MILD_INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORTING = auto()
    ABUSE = auto()
    MENACE = auto()
    HIT = auto()


Arc = tuple[Hashable, Symbol, float]
Transducer = Callable[[Hashable, Symbol], Arc]

STEM_LENGTHS = range(4, 8)
STEM_WILDCARD = "*"

# Fixed word lists for English, German, French and Spanish. Insults are learned from data instead.
FUNCTION_WORDS = {
    Symbol.INTENSIFIER: "absolute complete damn fucking total utter verdammter sale maldito",
    Symbol.INTENT: "going gonna ll shall will werde werden allons vais vamos voy",
    Symbol.VIOLENCE: (
        "beat hurt kill murder shoot stab strangle erschießen töten umbringen"
        " frapper massacrer tuer golpear matar"
    ),
    Symbol.TARGET: "you your yourself dich dir du euch te toi tu vous eres tú usted",
    Symbol.NEGATION: "never not kein keine nicht nie niemals jamais pas jamás no nunca",
    Symbol.REPORTING: (
        "called claimed quoted said says wrote nannte sagte schrieb dit écrit dijo escribió llamó"
    ),
}

_TOKEN_PATTERN = re.compile(r'(?P<word>[^\W\d_]+)|(?P<end>[.!?;]+)|["“”„«»]')
_CONTRACTED_NOT_PATTERN = re.compile(r"n['’]t\b")
_TOXIC_EVENTS = (Symbol.ABUSE, Symbol.MENACE)
_WINDOW_SIZE = 4


def build_lexicon(insults: Mapping[str, Symbol]) -> dict[str, Symbol]:
    """Merge ``FUNCTION_WORDS`` with the insults, which are whole words or stems ending in ``*``."""
    function_words = {
        word: symbol
        for symbol, words in FUNCTION_WORDS.items()
        for word in words.split()
    }
    return {**insults, **function_words}


def text_to_symbols(text: str, lexicon: Mapping[str, Symbol]) -> list[Symbol]:
    """Map words and punctuation to symbols, trying the whole word first, then its longest stem."""
    symbols = []
    for word, clause_end in _TOKEN_PATTERN.findall(
        _CONTRACTED_NOT_PATTERN.sub(" not", text.lower())
    ):
        symbol = (
            lexicon.get(word)
            if word
            else Symbol.CLAUSE_END if clause_end else Symbol.QUOTE
        )
        for length in reversed(STEM_LENGTHS):
            if symbol is None and length <= len(word):
                symbol = lexicon.get(word[:length] + STEM_WILDCARD)
        symbols.append(symbol or Symbol.OTHER)
    return symbols


def _countdown(remaining: int, reset: bool) -> int:
    return _WINDOW_SIZE if reset else max(remaining - 1, 0)


def insult(intensified: int, symbol: Symbol) -> Arc:
    """Emit ``ABUSE`` for an insult, with a higher weight immediately after an intensifier."""
    if symbol in (Symbol.INSULT, Symbol.MILD_INSULT):
        base_weight = 1.0 if symbol is Symbol.INSULT else 0.4
        return 0, Symbol.ABUSE, base_weight * (1.5 if intensified else 1.0)
    return int(symbol is Symbol.INTENSIFIER), symbol, 1.0


def threat(intended: int, symbol: Symbol) -> Arc:
    """Emit ``MENACE`` for a violent verb that follows a statement of intent."""
    if symbol is Symbol.VIOLENCE and intended:
        return 0, Symbol.MENACE, 1.0
    return _countdown(intended, symbol is Symbol.INTENT), symbol, 1.0


def target(state: int, symbol: Symbol) -> Arc:
    """Emit ``HIT`` for abuse, with double weight if targeted, and for violence only if targeted.

    A positive state counts down the words after a target. A negative state waits one word for a
    target, and its magnitude is the weight to add if one follows.
    """
    if symbol is Symbol.TARGET and state < 0:
        return _WINDOW_SIZE, Symbol.HIT, float(-state)
    if symbol in _TOXIC_EVENTS and state > 0:
        return 0, Symbol.HIT, 2.0 if symbol is Symbol.ABUSE else 3.0
    if pending_state := {Symbol.ABUSE: -1, Symbol.VIOLENCE: -2, Symbol.MENACE: -3}.get(
        symbol
    ):
        return pending_state, Symbol.HIT if symbol is Symbol.ABUSE else symbol, 1.0
    return _countdown(state, symbol is Symbol.TARGET), symbol, 1.0


def negation(negated: int, symbol: Symbol) -> Arc:
    """Down-weight hits that occur within a few words after a negation."""
    weight = 0.2 if negated and symbol is Symbol.HIT else 1.0
    return _countdown(negated, symbol is Symbol.NEGATION), symbol, weight


def reported_speech(opener: int, symbol: Symbol) -> Arc:
    """Down-weight hits that follow a reporting verb or appear inside quotation marks."""
    if symbol in (Symbol.QUOTE, Symbol.REPORTING):
        if opener == Symbol.QUOTE:
            return (0 if symbol is Symbol.QUOTE else opener), symbol, 1.0
        return int(symbol), symbol, 1.0
    return opener, symbol, 0.2 if opener and symbol is Symbol.HIT else 1.0


def compose_transducers(*transducers: Transducer) -> list[list[tuple[int, float]]]:
    """Build the transition table for the reachable product states of the transducers.

    Each transducer starts in state 0 and resets at the end of each clause. The table maps a state
    and input symbol to the next state and the hit weight, which is 0 if there is no hit.
    """
    start_state = (0,) * len(transducers)
    states = [start_state]
    state_ids = {start_state: 0}
    transitions = []
    for state in states:
        transitions.append([])
        for input_symbol in Symbol:
            next_substates = []
            symbol = input_symbol
            weight = 1.0
            for transducer, substate in zip(transducers, state):
                substate, symbol, factor = transducer(substate, symbol)
                next_substates.append(substate)
                weight *= factor
            next_state = (
                start_state
                if input_symbol is Symbol.CLAUSE_END
                else tuple(next_substates)
            )
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            transitions[-1].append(
                (state_ids[next_state], weight if symbol is Symbol.HIT else 0.0)
            )
    return transitions


def build_abuse_grammar() -> list[list[tuple[int, float]]]:
    """Compose all five transducers into a single finite-state machine."""
    return compose_transducers(insult, threat, target, negation, reported_speech)
