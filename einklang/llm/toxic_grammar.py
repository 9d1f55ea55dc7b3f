"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to symbols. A cascade of six transducers then rewrites and weights the symbols,
each consuming the output of the previous one:

    reported speech ∘ negation ∘ insult ∘ incitement ∘ threat ∘ target

For example, "you idiot" gets a high weight, "idiot" a low one, and "you are not an idiot" and "he called
you an idiot" almost none. All transducers reset at sentence boundaries, so only sentences that contain
an insult or a harm word need to be processed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from einklang.llm.transducers import Arc, TransitionTable, Transducer, compose
from einklang.llm.words import TokenizedTexts, split_words


class TokenClass(IntEnum):
    """Token classes. ``PAUSE`` ends a clause, ``STOP`` a sentence, and ``BREAK`` a line."""

    OTHER = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    SPEAKER = 5
    NEGATION = 6
    REPORT = 7
    QUOTE = 8
    PAUSE = 9
    STOP = 10
    BREAK = 11
    URGE = 12
    REFLEXIVE = 13


# Placeholder token for a newline.
_PILCROW = "¶"
# The built-in lexicon: English, German, French and Spanish tokens of each class.
LEXICON = {
    TokenClass.INSULT: """asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk
        loser losers moron morons pathetic scum stupid trash vermin worthless
        abschaum arschloch dummkopf trottel versager abruti connard crétin imbécile salaud
        estúpido gilipollas idiota imbécil""",
    TokenClass.HARM: """beat burn destroy hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln frapper tuer golpear matar""",
    TokenClass.INTENT: "going gonna i'll shall we'll will werde werden allons vais vamos voy",
    TokenClass.URGE: "go just please",
    TokenClass.TARGET: "you you're your du dich dir euch te toi tu vous eres tú usted",
    TokenClass.REFLEXIVE: "yourself yourselves",
    TokenClass.SPEAKER: "i we ich wir je nous yo",
    TokenClass.NEGATION: """ain't aren't can't cannot didn't doesn't don't isn't never no nobody not
        wasn't weren't won't wouldn't kein keine nicht nie jamais pas nunca""",
    TokenClass.REPORT: """alleged called claimed quoted said says shouted told wrote
        nannte sagte schrieb dit traité dijo llamó""",
    TokenClass.QUOTE: '" “ ” „ « »',
    TokenClass.PAUSE: ", ; : but aber sondern mais pero sino",
    TokenClass.STOP: ". ! ?",
    TokenClass.BREAK: _PILCROW,
}

# Maximum distance, in tokens, at which a negation, intent or target applies to a word.
SCOPE_TOKENS = 4
# Path weights, relative to a single untargeted insult.
QUOTED_WEIGHT = 0.1
INSULT_WEIGHT = 1.0
CONSECUTIVE_INSULT_WEIGHT = 0.5
TARGETED_WEIGHTS = {TokenClass.INSULT: 2.0, TokenClass.HARM: 4.0}

_CLAUSE_TERMINATORS = (TokenClass.PAUSE, TokenClass.STOP)
_PUNCTUATION = "".join(
    token
    for tokens in LEXICON.values()
    for token in tokens.split()
    if not token[0].isalpha()
)
_STOP_AND_QUOTE = "([{}]+)([{}])".format(
    *(LEXICON[s].replace(" ", "") for s in (TokenClass.STOP, TokenClass.QUOTE))
)


def _reported_speech(state: str, symbol: int) -> Arc:
    """Downweight insults and harm words inside quotes or after a non-first-person reporting verb.

    The state resets at line breaks; otherwise one unmatched quote would mask a whole unpunctuated chat log.
    """
    if symbol in (TokenClass.STOP, TokenClass.BREAK):
        return Arc("own", symbol)
    if symbol == TokenClass.QUOTE:
        return Arc("own" if state == "quoted" else "quoted", TokenClass.OTHER)
    if state in ("quoted", "reported"):
        return (
            Arc(state, TokenClass.OTHER, QUOTED_WEIGHT)
            if symbol in TARGETED_WEIGHTS
            else Arc(state, symbol)
        )
    if symbol == TokenClass.REPORT and state != "speaker":
        return Arc("reported", symbol)
    return Arc("speaker" if symbol == TokenClass.SPEAKER else "own", symbol)


def _negation(reach: int, symbol: int) -> Arc:
    """Suppress insults and harm words within the scope of a preceding negation in the same clause."""
    is_negated = reach and symbol in TARGETED_WEIGHTS
    return Arc(
        _update_scope(reach, symbol, TokenClass.NEGATION),
        TokenClass.OTHER if is_negated else symbol,
    )


def _insult(after_insult: bool, symbol: int) -> Arc:
    """Score insults, with extra weight for consecutive ones."""
    if symbol != TokenClass.INSULT:
        return Arc(False, symbol)
    return Arc(True, symbol, INSULT_WEIGHT + CONSECUTIVE_INSULT_WEIGHT * after_insult)


def _incitement(state: str, symbol: int) -> Arc:
    """Score clauses that start with a command to self-harm, and rewrite reflexive pronouns as targets."""
    if symbol == TokenClass.REFLEXIVE:
        return Arc(
            "inside",
            TokenClass.TARGET,
            TARGETED_WEIGHTS[TokenClass.HARM] * (state == "ordered"),
        )
    if symbol in (*_CLAUSE_TERMINATORS, TokenClass.BREAK) or (state, symbol) == (
        "opening",
        TokenClass.URGE,
    ):
        return Arc("opening", symbol)
    return Arc(
        "ordered" if (state, symbol) == ("opening", TokenClass.HARM) else "inside",
        symbol,
    )


def _threat(reach: int, symbol: int) -> Arc:
    """Suppress harm words that are outside the scope of an intent token."""
    lacks_intent = symbol == TokenClass.HARM and not reach
    return Arc(
        _update_scope(reach, symbol, TokenClass.INTENT),
        TokenClass.OTHER if lacks_intent else symbol,
    )


def _target(state: tuple[int, float], symbol: int) -> Arc:
    """Score an insult or threat that is within the scope of a target or immediately precedes one."""
    reach, pending_weight = state
    targeted_weight = TARGETED_WEIGHTS.get(symbol, 0.0)
    if targeted_weight:
        return (
            Arc((0, 0.0), symbol, targeted_weight)
            if reach
            else Arc((0, targeted_weight), symbol)
        )
    weight = pending_weight if symbol == TokenClass.TARGET else 0.0
    return Arc((_update_scope(reach, symbol, TokenClass.TARGET), 0.0), symbol, weight)


def _update_scope(reach: int, symbol: int, trigger: TokenClass) -> int:
    return (
        SCOPE_TOKENS
        if symbol == trigger
        else 0 if symbol in _CLAUSE_TERMINATORS else max(reach - 1, 0)
    )


CASCADE = (
    Transducer("own", _reported_speech),
    Transducer(0, _negation),
    Transducer(False, _insult),
    Transducer("opening", _incitement),
    Transducer(0, _threat),
    Transducer((0, 0.0), _target),
)


class Clause(NamedTuple):
    """A matched clause: its text index, its span in the flattened token array, and its path weight."""

    text: int
    start: int
    stop: int
    weight: float


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase words, keeping newlines and the lexicon's punctuation as tokens."""
    words = split_words(pc.replace_substring(texts, "\n", f" {_PILCROW} "))
    normalized = pc.replace_substring(pc.utf8_lower(words.vocabulary), "’", "'")
    # A quote right after a sentence terminator closes that sentence's quotation; it must not open a new one.
    normalized = pc.replace_substring_regex(normalized, _STOP_AND_QUOTE, r"\2\1")
    tokens = words._replace(vocabulary=normalized).split(
        rf"([{_PUNCTUATION}])|[^\pL\pM\pN']", r" \1 "
    )
    return tokens._replace(vocabulary=pc.utf8_trim(tokens.vocabulary, "'"))


def match_longest_stem(tokens: pa.Array, stems: Sequence[str]) -> np.ndarray:
    """Return the index of the longest stem that is a prefix of each token, or -1 if none matches.

    A stem with a trailing space matches only a whole token.
    """
    stem_indices = np.full(len(tokens), -1)
    if stems:
        padded, stem_array = pc.binary_join_element_wise(tokens, "", " "), pa.array(
            stems, tokens.type
        )
        min_length = min(map(len, stems))
        prefixes = [
            pc.utf8_slice_codeunits(strings, 0, min_length)
            for strings in (padded, stem_array)
        ]
        candidates = np.flatnonzero(pc.is_in(*prefixes))
        padded = padded.take(candidates)
        for length in sorted({len(stem) for stem in stems}):
            matches = (
                pc.index_in(pc.utf8_slice_codeunits(padded, 0, length), stem_array)
                .fill_null(-1)
                .to_numpy()
            )
            stem_indices[candidates[matches >= 0]] = matches[matches >= 0]
    return stem_indices


class Grammar:
    """The composed transducer cascade, using the built-in lexicon plus additional insult stems."""

    def __init__(self, insult_stems: Sequence[str] = ()):
        self.insult_stems = tuple(insult_stems)
        self._table = TransitionTable.of(reduce(compose, CASCADE), list(TokenClass))
        self._classes = {
            token: symbol
            for symbol, tokens in LEXICON.items()
            for token in tokens.split()
        }

    def symbols(self, tokens: pa.Array) -> np.ndarray:
        """Map each token to its symbol. The built-in lexicon takes precedence over the stems."""
        indices = pc.index_in(
            tokens, pa.array(self._classes.keys(), tokens.type)
        ).fill_null(-1)
        symbols = np.array([*self._classes.values(), TokenClass.OTHER], np.int8)[
            indices.to_numpy()
        ]
        symbols[
            (symbols == TokenClass.OTHER)
            & (match_longest_stem(tokens, self.insult_stems) >= 0)
        ] = TokenClass.INSULT
        return symbols

    def clauses(self, tokens: TokenizedTexts) -> Iterator[Clause]:
        """Yield the clauses with positive weight, in text order."""
        symbols = self.symbols(tokens.vocabulary)[tokens.ids]
        sentence_ends = np.flatnonzero(symbols[:-1] == TokenClass.STOP) + 1
        boundaries = np.sort(np.concatenate([tokens.offsets, sentence_ends]))
        triggers = np.flatnonzero(
            (symbols == TokenClass.INSULT) | (symbols == TokenClass.HARM)
        )
        sentence_indices = np.unique(np.searchsorted(boundaries, triggers, "right"))
        starts = boundaries[sentence_indices - 1]
        stops = boundaries[sentence_indices]
        text_indices = np.searchsorted(tokens.offsets, starts, "right") - 1

        for text_index, start, stop in zip(
            text_indices.tolist(), starts.tolist(), stops.tolist(), strict=True
        ):
            sentence = symbols[start:stop].tolist()
            clause_weight = 0.0
            path = zip(
                range(start + 1, stop + 1),
                sentence,
                self._table.weights(sentence),
                strict=True,
            )
            for token_end, symbol, weight in path:
                clause_weight += weight
                if symbol in _CLAUSE_TERMINATORS or token_end == stop:
                    if clause_weight > 0:
                        yield Clause(text_index, start, token_end, clause_weight)
                    start, clause_weight = token_end, 0.0
