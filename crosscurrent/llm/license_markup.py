"""Compiles licence templates in SPDX-style markup into word-level automata.

``<<beginOptional>> ... <<endOptional>>`` encloses optional text and may be nested.
``<<var;name="...";original="...";match="...">>`` is a replaceable region: if ``match`` lists
literal alternatives separated by ``|``, one of them must match; otherwise it is a wildcard for any
number of words. All other text is mandatory. Case, punctuation and line breaks are ignored.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from crosscurrent.llm.words import ASCII_NON_ALPHANUMERIC

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_ATTRIBUTE = re.compile(r'(\w+)="(.*?)"', re.DOTALL)
_PLAIN_ALTERNATIVES = re.compile(r"[\w\s|]+")


def tokenize_words(text: str) -> list[str]:
    """Tokenize and lowercase a template or phrase using the same rules as for documents."""
    return re.sub(ASCII_NON_ALPHANUMERIC, b" ", text.encode().lower()).decode().split()


@dataclass
class WordAutomaton:
    """A nondeterministic finite automaton (NFA) over words, with sequentially numbered states.

    ``takers`` maps each word to the states that consume it and advance by one. ``skips`` holds the
    epsilon transitions, and ``loops`` the wildcard states, which stay active on any word.

    State sets are bit masks, so one step advances all active states at once.
    """

    last: int = 0
    loops: int = 0
    takers: dict[str, int] = field(default_factory=lambda: defaultdict(int))
    skips: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    @classmethod
    def compile(cls, markup: str) -> WordAutomaton:
        """Compile the template from its first mandatory word to its last.

        Leading and trailing regions can always be empty, so they do not affect whether it matches.
        """
        parts = _TAG.split(markup)
        depth = 0
        mandatory_indices = []
        for index, part in enumerate(parts):
            if index % 2:
                depth += part.startswith("beginOptional") - part.startswith(
                    "endOptional"
                )
            elif depth == 0 and tokenize_words(part):
                mandatory_indices.append(index)
            if depth < 0:
                break
        if depth or not mandatory_indices:
            raise ValueError(
                "A template needs balanced optional regions and some mandatory wording"
            )

        automaton, optional_stack = cls(), []
        for index, part in enumerate(
            parts[mandatory_indices[0] : mandatory_indices[-1] + 1]
        ):
            if index % 2 == 0:
                automaton._add_words(tokenize_words(part))
            elif part.startswith("beginOptional"):
                optional_stack.append(automaton._add_junction())
            elif part.startswith("endOptional"):
                automaton._add_skip(optional_stack.pop())
            elif part.startswith("var"):
                automaton._add_replaceable(dict(_ATTRIBUTE.findall(part)))
            else:
                raise ValueError(f"Unknown markup <<{part}>>")
        return automaton

    def _add_words(self, words: Iterable[str]) -> None:
        for word in words:
            self.takers[word] |= 1 << self.last
            self.last += 1

    def _add_skip(self, source: int) -> None:
        self.skips[source] |= 1 << self.last

    def _add_dead_end(self) -> int:
        """Add a state that consumes no word and can only be left by an epsilon transition."""
        self.last += 1
        return self.last - 1

    def _add_junction(self) -> int:
        self._add_skip(junction := self._add_dead_end())
        return junction

    def _add_replaceable(self, attributes: dict[str, str]) -> None:
        if _PLAIN_ALTERNATIVES.fullmatch(attributes.get("match", "")):
            entry_state = self._add_dead_end()
            exit_states = []
            for alternative in attributes["match"].split("|"):
                self._add_skip(entry_state)
                self._add_words(tokenize_words(alternative))
                exit_states.append(self._add_dead_end())
            for source in exit_states:
                self._add_skip(source)
        else:
            self.loops |= 1 << self._add_junction()

    def step(self, states: int, word: str | None) -> int:
        """Return the active states after ``word``; None represents an out-of-vocabulary word."""
        pending = ((states & self.takers.get(word, 0)) << 1) | (states & self.loops)
        reached = 0
        while pending:
            lowest_bit = pending & -pending
            reached |= lowest_bit
            pending = (
                pending | self.skips.get(lowest_bit.bit_length() - 1, 0)
            ) & ~reached
        return reached

    def match(self, words: Iterable[str | None]) -> int:
        """Return the length of the shortest matching prefix of ``words``, or 0 if there is none."""
        states = 1
        for count, word in enumerate(words, start=1):
            states = self.step(states, word)
            if states >> self.last:
                return count
            if not states:
                break
        return 0

    def find(
        self, words: Sequence[str | None], starts: Sequence[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the half-open ranges of the shortest matches from ``starts`` (sorted ascending).

        When matches end at the same position, only the innermost is reported, so an incomplete
        licence does not match all the text up to a later one. Partial matches with the same state
        set are merged for the same reason, which keeps the runtime linear however many are active.
        """
        partial_matches = {}
        for start, stop in pairwise([*starts, len(words)]):
            partial_matches[1] = start
            for position in range(start, stop):
                next_matches, accepted_starts = {}, []
                for states, match_start in partial_matches.items():
                    states = self.step(states, words[position])
                    if states >> self.last:
                        accepted_starts.append(match_start)
                    elif states:
                        next_matches[states] = max(
                            match_start, next_matches.get(states, 0)
                        )
                if accepted_starts:
                    yield max(accepted_starts), position + 1
                if not (partial_matches := next_matches):
                    break
