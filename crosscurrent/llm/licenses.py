"""Detects licence text in documents by running template automata over their words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_join, sort_array

from crosscurrent.llm.frames import Columns, map_texts
from crosscurrent.llm.license_markup import WordAutomaton
from crosscurrent.llm.license_templates import TEMPLATES, Template
from crosscurrent.llm.words import ASCII_NON_ALPHANUMERIC, WordSpans, split_words

_SCHEMA = """doc_id bigint, n_words bigint, score double,
    matches array<struct<label: string, kind: string, start: bigint, end: bigint>>"""


class _LicenseScanner:
    """Scans text with template automata, indexed by the first two words each can match."""

    def __init__(self, templates: Sequence[Template]) -> None:
        automata = [WordAutomaton.compile(template.markup) for template in templates]
        vocab = sorted({word for automaton in automata for word in automaton.takers})
        hashes = split_words(
            pa.array(vocab, pa.string()), ASCII_NON_ALPHANUMERIC
        ).hashes()
        self.hashes = np.append(np.sort(hashes), np.uint64(2**64 - 1))
        self.vocabulary = np.array(
            [*(vocab[i] for i in np.argsort(hashes)), None], object
        )
        self.templates = templates
        self.automata = automata

        self.opens = np.zeros((len(self.vocabulary),) * 2, bool)
        self.by_first_word = defaultdict(list)
        for index, automaton in enumerate(automata):
            for word_id, word in enumerate(self.vocabulary):
                if states := automaton.step(1, word):
                    self.by_first_word[word_id].append(index)
                    can_follow = [
                        automaton.step(states, second) > 0 for second in self.vocabulary
                    ]
                    self.opens[word_id] |= np.array(can_follow) | bool(
                        automaton.match([word])
                    )

    def _numbers(self, words: WordSpans) -> np.ndarray:
        """Map words to vocabulary indices, using the last index for out-of-vocabulary words."""
        hashes = words.hashes()
        indices = np.searchsorted(self.hashes, hashes)
        return np.where(
            self.hashes[indices] == hashes, indices, len(self.vocabulary) - 1
        )

    def _matches(
        self, word_ids: np.ndarray, starts: np.ndarray
    ) -> list[tuple[int, int, int]]:
        """Return the matches in one text as sorted ``(start, template index, end)`` tuples."""
        words = self.vocabulary[word_ids]
        starts_by_template = defaultdict(list)
        for start in starts.tolist():
            for index in self.by_first_word[word_ids[start]]:
                starts_by_template[index].append(start)
        return sorted(
            (start, index, end)
            for index, template_starts in starts_by_template.items()
            for start, end in self.automata[index].find(words, template_starts)
        )

    def scan(self, doc_ids: pa.Array, texts: pa.Array) -> Columns:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC)
        word_ids = self._numbers(words)
        starts = np.flatnonzero(self.opens[word_ids, np.roll(word_ids, -1)])
        bounds = np.searchsorted(starts, words.offsets)
        matches = [[] for _ in texts]
        covered_counts = np.zeros(len(texts))
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            doc_start, doc_end = words.offsets[row : row + 2].tolist()
            local_starts = starts[bounds[row] : bounds[row + 1]] - doc_start
            covered_end = 0
            for start, index, end in self._matches(
                word_ids[doc_start:doc_end], local_starts
            ):
                template = self.templates[index]
                matches[row].append((template.label, template.kind, start, end))
                covered_counts[row] += max(end - max(start, covered_end), 0)
                covered_end = max(covered_end, end)
        word_counts = np.diff(words.offsets)
        score = covered_counts / np.maximum(word_counts, 1)
        return {
            "doc_id": doc_ids,
            "n_words": word_counts,
            "score": score,
            "matches": matches,
        }


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Scan each row for licences and return ``doc_id``, ``n_words``, ``score`` and ``matches``.

    ``score`` is the fraction of words covered by matches. Each match has its template's ``label``
    and ``kind`` and a zero-based, half-open word range. Matches may overlap and may occur anywhere
    in a text of any length. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z lowercased.

    Null or empty text has no words, no matches and a score of 0. Rows are processed independently,
    so duplicate rows and null ids are preserved. Other columns are dropped, and empty input
    produces empty output.
    """
    return map_texts(docs, _LicenseScanner(templates).scan, _SCHEMA)


def format_labels(matches: Column) -> Column:
    """Return the distinct labels in ``matches`` as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches["label"])), ",")
