"""Weighted finite-state grammar of abusive clauses.

Words become symbols with weights: insult, threat, target (a person spoken
to or about), negation and reported speech.  One small transducer per kind
reads the symbols of a clause; each keeps a state and passes on a factor.
Their composition runs all of them over the clause in step and multiplies
the factors, so ``you idiot`` weighs more than ``idiot``, and ``not an
idiot`` or ``she said "idiot"`` weigh less.
"""

from __future__ import annotations

import re

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "insult", "threat", "target", "negation", "report", "other"

# Words of each kind in English, Spanish, French and German.
WORDS = {
    THREAT: "kill hurt destroy beat burn matar destruir pegar tuer frapper détruire töten schlagen vernichten",
    TARGET: "you your yourself he she him her they them tú usted él ella ustedes tu toi vous il elle ils du dich dir ihr er",
    NEGATION: "not never no isn't aren't don't doesn't nunca jamás pas jamais nicht kein keine niemals",
    REPORT: "said says wrote quoted called claims dijo dice escribió dit écrit sagte schrieb nannte",
}
# Strong everyday insults in English, known before any label is seen.
INSULTS = "idiot moron loser stupid pathetic worthless disgusting scum"

SYMBOLS = {word: kind for kind, words in WORDS.items() for word in words.split()}

# (state, symbol) -> (next state, factor); other symbols keep the state with factor 1.
# States that a rule leaves to "start" after an insult let the modifier act once.
TARGETED = {("start", TARGET): ("aimed", 1.0), ("aimed", INSULT): ("start", 1.5), ("aimed", THREAT): ("start", 1.5)}
THREATENED = {("start", TARGET): ("aimed", 1.0), ("start", THREAT): ("armed", 0.1), ("aimed", THREAT): ("aimed", 1.0),
              ("armed", TARGET): ("aimed", 10.0)}
NEGATED = {("start", NEGATION): ("negated", 1.0), ("negated", INSULT): ("start", 0.3), ("negated", THREAT): ("start", 0.3)}
REPORTED = {("start", REPORT): ("reported", 1.0), ("reported", INSULT): ("reported", 0.4),
            ("reported", THREAT): ("reported", 0.4)}
GRAMMAR = (TARGETED, THREATENED, NEGATED, REPORTED)

# A colon doesn't end a clause: reported speech follows it.
CLAUSE_END = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
# "du" is German for "you", but French for "of the": beside these words it is French.
AMBIGUOUS, FRENCH = "du", frozenset("le la les des et est un une que qui dans pour".split())
THREAT_WEIGHT = 1.0


def clauses(text: str) -> list[list[str]]:
    """Lower-cased words of every clause, without words that only look like symbols."""
    found = [WORD.findall(clause) for clause in CLAUSE_END.split(text.lower().replace("\u2019", "'"))]
    return [[w for w in words if w != AMBIGUOUS] if AMBIGUOUS in words and not FRENCH.isdisjoint(words) else words
            for words in found]


def clause_weight(symbols: list[tuple[str, float]]) -> float:
    """Total weight of a clause given as (symbol, weight) pairs."""
    states = ["start"] * len(GRAMMAR)
    total, pending = 0.0, 0.0
    for symbol, weight in symbols:
        factor = 1.0
        for i, machine in enumerate(GRAMMAR):
            states[i], passed = machine.get((states[i], symbol), (states[i], 1.0))
            factor *= passed
        if symbol == INSULT:
            total += weight * factor
        elif symbol == THREAT:
            pending = THREAT_WEIGHT * factor
            total += pending
        elif factor > 1 and pending:
            # The target named after the threat: "will hurt you".
            total += pending * (factor - 1)
            pending = 0.0
    return total
