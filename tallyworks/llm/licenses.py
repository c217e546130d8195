"""License detection using a positional index of the rarest words in license templates.

The first pass computes the document frequency of each template word. Each key phrase is then indexed by its
highest-IDF words and their positions. The second pass looks up those words in each file, intersects their postings
by relative position, verifies candidate phrases word for word, and matches a template when all its key phrases
occur at roughly the expected offsets. Index size depends on the templates, not on the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tallyworks.llm.arrays import distinct, lookup_with_prefilter
from tallyworks.llm.batches import arrow_struct_column
from tallyworks.llm.license_templates import FAMILY_NAMES, NOTICES, Template
from tallyworks.llm.positional_index import PositionalIndex, extract_words
from tallyworks.llm.tallies import inverse_document_frequencies

SCAN_SCHEMA = "n_words bigint, matches array<struct<label string, template int, start bigint, score double>>"


@dataclass(frozen=True)
class LicenseIndex:
    templates: PositionalIndex

    @classmethod
    def build(
        cls, corpus: DataFrame, templates: Sequence[Template] = FAMILY_NAMES + NOTICES
    ) -> "LicenseIndex":
        """Index the templates using document frequencies from the ``text`` column of ``corpus``.

        Duplicate rows are counted separately. IDF ties are broken by earliest position; with an empty corpus,
        all words tie.
        """
        return cls(PositionalIndex.build(templates, partial(_compute_idf, corpus)))

    def scan(self, text: Column | str) -> Column:
        """Return a struct of each text's ``n_words`` and license ``matches``, sorted by position, then template.

        Words are runs of letters and digits. ASCII letters are lowercased and all non-ASCII characters count as
        letters. Each match has the template's ``label`` and index, the zero-based word offset of its first key
        phrase (``start``), and a ``score`` of at most 1: the IDF-weighted fraction of the template found in the
        text. A null text has no words.
        """
        return arrow_struct_column(self.templates.scan, SCAN_SCHEMA, text)


def _compute_idf(corpus: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    def get_distinct_terms_per_doc(strings: pa.Array) -> np.ndarray:
        words = extract_words(strings)
        positions, term_ids = lookup_with_prefilter(vocabulary, words.hashes)
        return (
            distinct(
                np.searchsorted(words.offsets, positions, side="right") << 32 | term_ids
            )
            & 0xFFFFFFFF
        )

    return inverse_document_frequencies(
        corpus, len(vocabulary), get_distinct_terms_per_doc
    )
