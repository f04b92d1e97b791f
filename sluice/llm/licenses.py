"""Licence notices in texts, found by matching template markup.

A template says which words a notice must have, which may be missing and where
any words may stand. It is compiled into an automaton over words. The automaton
starts wherever a template's opening words stand in the text, and accepts only
if all of the mandatory wording follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.llm.license_templates import PHRASES, TEMPLATES

#: Letters A-Z become lower case; every other ASCII character but letters and digits parts words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_MARKUP = regex.compile(r"(<<beginOptional>>|<<endOptional>>|<<var;max=\d+>>)")
#: Words of a template that must stand at a place before its automaton is tried there.
OPENING_WORDS = 2

FOUND = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
         "base_labels string, labels string, score double")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of a-z, 0-9 and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


@dataclass
class Automaton:
    """Steps over words. ``jumps`` leads from a step to one that may follow without a word."""

    label: str
    steps: list[bytes | None] = field(default_factory=list)  # None takes any word
    jumps: dict[int, int] = field(default_factory=dict)
    mandatory: int = 0

    @classmethod
    def compile(cls, label: str, template: str) -> Automaton:
        made, opened = cls(label), None
        for part in _MARKUP.split(template):
            if part == "<<beginOptional>>":
                opened = len(made.steps)
            elif part == "<<endOptional>>":
                made.jumps[opened] = len(made.steps)
                opened = None
            elif part.startswith("<<var"):
                most = int(part[len("<<var;max="):-2])
                end = len(made.steps) + most
                made.jumps |= {i: end for i in range(len(made.steps), end)}
                made.steps += [None] * most
            else:
                own = words_of(part)
                made.steps += own
                made.mandatory += len(own) if opened is None else 0
        return made

    def _reached(self, steps: set[int]) -> set[int]:
        waiting, reached = list(steps), set(steps)
        while waiting:
            to = self.jumps.get(waiting.pop())
            if to is not None and to not in reached:
                reached.add(to)
                waiting.append(to)
        return reached

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the words from ``start`` on begin with the template's wording."""
        at = self._reached({0})
        for word in words[start:start + len(self.steps)]:
            if len(self.steps) in at:
                return True
            at = self._reached({s + 1 for s in at if self.steps[s] in (None, word)})
            if not at:
                return False
        return len(self.steps) in at


@cache
def compiled() -> tuple[regex.Pattern, dict[bytes, list[Automaton]]]:
    """A pattern that finds the openings of all templates, and the automata by opening."""
    by_opening: dict[bytes, list[Automaton]] = {}
    for label, template in [*PHRASES.items(), *((k, t) for k, own in TEMPLATES.items() for t in own)]:
        automaton = Automaton.compile(label, template)
        by_opening.setdefault(b" ".join(automaton.steps[:OPENING_WORDS]), []).append(automaton)
    # Looking ahead lets openings overlap.
    openings = b"|".join(map(regex.escape, by_opening))
    return regex.compile(rb"(?<![^ ])(?=(" + openings + rb")(?![^ ]))"), by_opening


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """The fields of ``FOUND`` for one text."""
    words = words_of(text)
    joined = b" ".join(words)
    pattern, by_opening = compiled()
    places, labels, strongest, number, at = [], set(), 0, 0, 0
    for opening in pattern.finditer(joined):
        number += joined.count(b" ", at, opening.start())
        at = opening.start()
        for automaton in by_opening[opening[1]]:
            if automaton.accepts(words, number):
                labels.add(automaton.label)
                strongest = max(strongest, automaton.mandatory)
                if automaton.label in PHRASES:
                    places.append(number)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(labels & PHRASES.keys())), ",".join(sorted(labels)), strongest / (strongest + 3))


def license_notices(text: Column) -> Column:
    """A struct of what was found in each whole text.

    ``n_words``; ``n_base``, the places where one of ``PHRASES`` stands, with
    the first and last of them as word numbers from 0 (null without any);
    ``base_labels``, their distinct labels, and ``labels``, those of all
    templates, sorted and joined by commas; and ``score``, which is 0 without a
    notice and nears 1 with the length of the longest mandatory wording found.
    Null and empty texts have no words.
    """
    @F.pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in FOUND.split(", ")]
        for texts in batches:
            rows = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return found(text)
