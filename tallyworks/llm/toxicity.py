"""k-nearest-neighbour (kNN) toxicity classifier that returns the neighbours as evidence for each score.

Documents and labelled examples are TF-IDF vectors over :mod:`marker_terms`. The examples are a bounded sample, so
their inverted index is broadcast and exact nearest-neighbour search needs no shuffle.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, arrays_zip, broadcast, lit, xxhash64

from tallyworks.llm.arrays import to_list_array, sizes_to_offsets
from tallyworks.llm.batches import Columns, arrow_struct_column
from tallyworks.llm.block_max import BlockMaxIndex, SparseVectors
from tallyworks.llm.documents import bounded_sample, document_id, materialize
from tallyworks.llm.marker_terms import MarkerTerms, select_terms, compute_term_weights
from tallyworks.workspace import short_lived_scratch

HOLDOUT_EVERY = 5
# Prior weight for "not toxic", half that of an identical example, so a few distant neighbours cannot outweigh it.
ABSTENTION = 0.5
# Default slope and intercept mapping a vote to log-odds, and the strength of the L2 penalty towards that default.
DEFAULT_CALIBRATION = (8.0, -4.0)
REGULARISATION_STRENGTH = 0.05
PREDICTION_SCHEMA = "score double, vote double, evidence array<struct<doc_id bigint, label int, similarity double>>"


@dataclass(frozen=True)
class ToxicityModel:
    terms: MarkerTerms
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    k: int
    calibration: tuple[float, float] = DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        labels: DataFrame,
        k: int = 15,
        max_examples: int = 20_000,
        max_postings: int = 2_000_000,
        min_evidence: float = 6.0,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Fit on the documents listed in ``labels``, a ``(doc_id, label)`` table where 1 is toxic and 0 is not.

        Indexes a seeded sample of at most ``max_examples`` labelled documents with all of its marker terms. To bound
        the broadcast size, the sample is halved until it has at most ``max_postings`` postings. Document frequencies
        are computed over the whole corpus. One fifth of the examples is held out from term selection and used for
        calibration. Identical texts are deduplicated and labelled toxic if any copy is. Null labels and ids are
        ignored. With no toxic examples (e.g. an empty table), every document gets the same low score.
        """
        with short_lived_scratch():
            sample = materialize(
                _sample_examples(corpus, labels, max_examples, seed),
                "toxicity-examples",
            )
            examples, selected_terms = _downsample_to_budget(
                sample, min_evidence, max_postings, seed
            )
            terms = compute_term_weights(corpus, selected_terms)
            vectorised = _vectorise_examples(examples, terms)
            offsets = sizes_to_offsets(vectorised["terms"].value_lengths().to_numpy())
            vectors = SparseVectors(
                *(
                    vectorised[name].flatten().to_numpy()
                    for name in ("terms", "weights")
                ),
                offsets,
            )
            model_args = (
                terms,
                BlockMaxIndex.build(vectors),
                vectorised["doc_id"].to_numpy(),
                vectorised["label"].to_numpy(),
                k,
            )
            vote = (
                cls(*model_args).assess("text", without="doc_id")["vote"].alias("vote")
            )
            holdout = (
                examples.filter("reserved")
                .select("doc_id", vote, "label")
                .toArrow()
                .sort_by("doc_id")
            )
        return cls(
            *model_args,
            _calibrate(holdout["vote"].to_numpy(), holdout["label"].to_numpy()),
        )

    def assess(self, text: Column | str, without: Column | str | None = None) -> Column:
        """Return a struct of the toxicity probability ``score``, the uncalibrated ``vote`` and the ``evidence``.

        ``evidence`` lists the top ``k`` examples by descending cosine similarity; each vote is weighted by squared
        similarity. Ties are broken by index order. Text sharing no term with any example, including null or empty
        text, has no evidence and a vote of 0. ``without`` is a column with the example id to exclude for each row.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (vars(self.terms), vars(self.index), self.doc_ids, self.labels)
        )
        k, (slope, intercept) = self.k, self.calibration

        def predict_batch(
            strings: pa.Array, excluded_ids: pa.Array | None = None
        ) -> Columns:
            terms, index, doc_ids, labels = broadcast_model.value
            nearest, similarities = BlockMaxIndex(**index).nearest(
                MarkerTerms(**terms).vectors(strings), k + 1
            )
            is_neighbour = similarities > 0
            if excluded_ids is not None:
                is_neighbour[is_neighbour] = (
                    doc_ids[nearest[is_neighbour]]
                    != excluded_ids.to_numpy()[np.nonzero(is_neighbour)[0]]
                )
            is_neighbour &= np.cumsum(is_neighbour, axis=1) <= k
            row_idx = np.nonzero(is_neighbour)[0]
            neighbour_idx = nearest[is_neighbour]
            similarity = np.minimum(similarities[is_neighbour], 1)
            toxic_weight, total_weight = (
                np.bincount(row_idx, similarity**2 * mask, len(strings))
                for mask in (labels[neighbour_idx], 1)
            )
            vote = toxic_weight / (total_weight + ABSTENTION)
            evidence = pa.StructArray.from_arrays(
                [doc_ids[neighbour_idx], labels[neighbour_idx], similarity],
                ["doc_id", "label", "similarity"],
            )
            return {
                "score": _logistic(slope * vote + intercept),
                "vote": vote,
                "evidence": to_list_array(
                    evidence, sizes_to_offsets(is_neighbour.sum(axis=1))
                ),
            }

        return arrow_struct_column(
            predict_batch,
            PREDICTION_SCHEMA,
            text,
            *([] if without is None else [without]),
        )


def _sample_examples(
    corpus: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample at most ``max_examples`` distinct texts as ``(text, doc_id, label, reserved)`` rows."""
    grouped_labels = labels.filter("label IN (0, 1) AND doc_id IS NOT NULL").groupBy(
        document_id()
    )
    deduped_labels = grouped_labels.agg(F.max("label").cast("int").alias("label"))
    sampled_labels = materialize(
        bounded_sample(deduped_labels, max_examples, seed), "toxicity-labels"
    )
    labelled_docs = corpus.select(document_id(), "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduped_docs = labelled_docs.groupBy("doc_id", "label").agg(
        F.max("text").alias("text")
    )
    examples = deduped_docs.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )
    return examples.withColumn(
        "reserved", xxhash64(lit(seed), "text") % HOLDOUT_EVERY == 0
    )


def _downsample_to_budget(
    sample: DataFrame, min_evidence: float, max_postings: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Halve the sample until it has at most ``max_postings`` postings, then return it with its marker terms."""
    for n_halvings in itertools.count():
        examples = sample.filter(xxhash64("doc_id", lit(seed)) % 2**n_halvings == 0)
        selected_terms = materialize(
            select_terms(examples, min_evidence), "marker-terms"
        )
        if selected_terms.selectExpr("coalesce(sum(n), 0)").first()[0] <= max_postings:
            return examples, selected_terms


def _vectorise_examples(examples: DataFrame, terms: MarkerTerms) -> dict[str, pa.Array]:
    """Return non-empty example vectors, sorted by highest-weighted term so that similar examples share an index block."""

    def vectorise(strings: pa.Array) -> Columns:
        term_ids, weights, offsets = terms.vectors(strings)
        return {
            "terms": to_list_array(term_ids, offsets),
            "weights": to_list_array(weights, offsets),
        }

    vector = arrow_struct_column(
        vectorise, "terms array<bigint>, weights array<double>", "text"
    ).alias("vector")
    vectors_df = examples.select("doc_id", "label", vector).select(
        "doc_id", "label", "vector.*"
    )
    top_term = array_max(arrays_zip("weights", "terms"))["terms"]
    table = vectors_df.withColumn("weightiest", top_term).toArrow().drop_null()
    table = table.sort_by([("weightiest", "ascending"), ("doc_id", "ascending")])
    return {name: table[name].combine_chunks() for name in table.column_names}


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Steps use an upper bound on the Hessian, so they cannot overshoot."""
    features = np.column_stack([votes, np.ones(len(votes))])
    prior = np.array(DEFAULT_CALIBRATION)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + REGULARISATION_STRENGTH * np.eye(2)
    )
    coefs = prior
    for _ in range(2000):
        gradient = features.T @ (
            _logistic(features @ coefs) - labels
        ) + REGULARISATION_STRENGTH * (coefs - prior)
        coefs = coefs - inv_hessian_bound @ gradient
    return float(coefs[0]), float(coefs[1])
