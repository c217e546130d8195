"""Positional inverted index of template key phrases, each indexed by its rarest words."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyworks.llm.arrays import distinct, lookup_with_prefilter, concat_ranges
from tallyworks.llm.batches import Columns
from tallyworks.llm.license_templates import Template
from tallyworks.llm.texts import ALPHANUMERIC, Texts, Words

POSTED_WORDS = 2
# Maximum number of words a file may insert or omit between template parts, e.g. a copyright holder's name.
SLACK = 8
# Templates with fewer words than this can match by chance, so their scores are scaled down proportionally.
DISTINCTIVE_WORDS = 6


class KeyPhrase(NamedTuple):
    template: int
    position: int
    words: np.ndarray


class WordPositions(NamedTuple):
    """Occurrences of vocabulary words in a batch of texts, stored as sorted, packed (word id, position) keys."""

    keys: np.ndarray
    text_offsets: np.ndarray

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_offsets, positions, side="right") - 1

    def near(
        self, word_ids: np.ndarray, anchors: np.ndarray, first: int, slack: int
    ) -> np.ndarray:
        """Return, per anchor and word, whether the word occurs within ``slack`` of its expected position.

        Expected positions start ``first`` words after the anchor. Only the anchor's own text is searched.
        """
        text_idx = self.text_at(anchors)[:, None]
        expected = anchors[:, None] + first + np.arange(len(word_ids))
        return _any_between(
            self.keys,
            word_ids << 32,
            *self.clip(text_idx, expected - slack, expected + slack + 1),
        )

    def clip(
        self, text_idx: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(low, self.text_offsets[text_idx]), np.minimum(
            high, self.text_offsets[text_idx + 1]
        )


@dataclass(frozen=True)
class PositionalIndex:
    """Key phrase index. Word ids index into ``vocabulary``; ``postings`` rows are (word id, phrase id, position)."""

    labels: tuple[str, ...]
    vocabulary: np.ndarray
    idf: np.ndarray
    wordings: tuple[np.ndarray, ...]
    phrases: tuple[KeyPhrase, ...]
    postings: np.ndarray

    @classmethod
    def build(
        cls,
        templates: Sequence[Template],
        compute_idf: Callable[[np.ndarray], np.ndarray],
    ) -> "PositionalIndex":
        """Index ``templates``. ``compute_idf`` maps sorted word hashes to their inverse document frequencies."""
        tokenized = [
            extract_words(pa.array(template.parts())) for template in templates
        ]
        vocabulary = distinct(np.concatenate([words.hashes for words in tokenized]))
        idf = compute_idf(vocabulary)
        template_words, phrases = [
            np.searchsorted(vocabulary, words.hashes) for words in tokenized
        ], []
        for template_id, words in enumerate(tokenized):
            spans = list(zip(words.offsets[1::2], words.offsets[2::2]))
            if not spans or any(start == end for start, end in spans):
                raise ValueError(
                    f"A template needs key phrases, each with a word: {templates[template_id]}"
                )
            phrases += [
                KeyPhrase(template_id, start, template_words[template_id][start:end])
                for start, end in spans
            ]
        postings = sorted(
            (phrase.words[position], phrase_id, position)
            for phrase_id, phrase in enumerate(phrases)
            for position in np.argsort(-idf[phrase.words], kind="stable")[:POSTED_WORDS]
        )
        labels = tuple(template.label for template in templates)
        return cls(
            labels,
            vocabulary,
            idf,
            tuple(template_words),
            tuple(phrases),
            np.array(postings),
        )

    def scan(self, strings: pa.Array) -> Columns:
        words = extract_words(strings)
        positions, word_ids = lookup_with_prefilter(self.vocabulary, words.hashes)
        occurrences = WordPositions(np.sort(word_ids << 32 | positions), words.offsets)
        phrase_starts = dict(self._phrase_places(positions, word_ids, occurrences))
        matches = [[] for _ in range(len(strings))]
        for template_id in {
            self.phrases[phrase_id].template for phrase_id in phrase_starts
        }:
            starts, scores = self._template_places(
                template_id, phrase_starts, occurrences
            )
            for row, start, score in zip(occurrences.text_at(starts), starts, scores):
                matches[row].append(
                    (
                        self.labels[template_id],
                        template_id,
                        start - words.offsets[row],
                        score,
                    )
                )
        sorted_matches = [
            sorted(row_matches, key=lambda match: (match[2], match[1]))
            for row_matches in matches
        ]
        return {"n_words": np.diff(words.offsets), "matches": sorted_matches}

    def _phrase_places(
        self, positions: np.ndarray, word_ids: np.ndarray, occurrences: WordPositions
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield key phrase ids with their start positions.

        Each posting votes for a start. Starts on which all of a phrase's postings agree are verified word by word.
        """
        bounds = np.searchsorted(
            self.postings[:, 0], np.arange(len(self.vocabulary) + 1)
        )
        n_postings = np.diff(bounds)[word_ids]
        _, phrase_ids, word_offsets = self.postings[
            concat_ranges(bounds[word_ids], n_postings)
        ].T
        implied_starts = np.repeat(positions, n_postings) - word_offsets
        candidates, votes = np.unique(
            (phrase_ids << 32 | implied_starts)[implied_starts >= 0], return_counts=True
        )
        unanimous = candidates[
            votes == np.bincount(self.postings[:, 1])[candidates >> 32]
        ]
        for phrase_id in distinct(unanimous >> 32).tolist():
            starts = unanimous[unanimous >> 32 == phrase_id] & 0xFFFFFFFF
            yield phrase_id, starts[
                occurrences.near(
                    self.phrases[phrase_id].words, starts, first=0, slack=0
                ).all(axis=1)
            ]

    def _template_places(
        self,
        template_id: int,
        phrase_starts: dict[int, np.ndarray],
        occurrences: WordPositions,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions where a template's first key phrase is followed by all the others, with match scores."""
        empty = np.zeros(0, np.int64)
        first_id, *other_ids = (
            i for i, phrase in enumerate(self.phrases) if phrase.template == template_id
        )
        starts = phrase_starts.get(first_id, empty)
        first_offset = self.phrases[first_id].position
        for phrase_id in other_ids:
            expected = starts + self.phrases[phrase_id].position - first_offset
            window = occurrences.clip(
                occurrences.text_at(starts),
                np.maximum(expected - SLACK, starts),
                expected + SLACK + 1,
            )
            starts = starts[
                _any_between(phrase_starts.get(phrase_id, empty), 0, *window)
            ]
        word_ids = self.wordings[template_id]
        coverage = np.average(
            occurrences.near(word_ids, starts, -first_offset, SLACK),
            axis=1,
            weights=self.idf[word_ids],
        )
        return starts, np.minimum(coverage, 1) * min(
            len(word_ids) / DISTINCTIVE_WORDS, 1
        )


def extract_words(strings: pa.Array) -> Words:
    return Texts.of(strings).lower().words(ALPHANUMERIC)


def _any_between(
    sorted_values: np.ndarray, base: np.ndarray | int, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    return np.searchsorted(sorted_values, base + low) < np.searchsorted(
        sorted_values, base + high
    )
