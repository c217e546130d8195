"""Sentence sentiment classification with a pretrained recursive neural network that parses greedily."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, transform

from tallyworks.functions.sentiment import CLASS_BUCKETS, NEUTRAL_CLASS
from tallyworks.functions.text import letter_runs
from tallyworks.operators.python_rows import register_module_by_value

EMBEDDING_DIM = 16
# The last column of the compose and classify matrices is the bias.
WEIGHT_SHAPES = {
    "compose": (EMBEDDING_DIM, 2 * EMBEDDING_DIM + 1),
    "attach": (1, EMBEDDING_DIM),
    "classify": (len(CLASS_BUCKETS), EMBEDDING_DIM + 1),
}
MAX_WORDS = 1_000_000
# Identical pairs must tie, even if matrix multiplication rounds their rows differently.
TIE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class RecursiveNetwork:
    """The model's vocabulary, word embeddings and weight matrices, broadcast to the executors."""

    parameters: Broadcast

    @classmethod
    def load(
        cls,
        word_vectors: DataFrame,
        model_weights: DataFrame,
        max_words: int = MAX_WORDS,
    ) -> "RecursiveNetwork":
        """Load a model from ``(word, vector)`` and ``(matrix, row_no, col_no, weight)``. Missing values become 0."""
        padded_vector = f"transform(sequence(0, {EMBEDDING_DIM - 1}), place -> coalesce(get(vector, place), 0D)) AS vector"
        vocab = (
            word_vectors.selectExpr("word", padded_vector)
            .limit(max_words + 1)
            .toArrow()
        )
        if len(vocab) > max_words:
            raise ValueError(
                f"The model knows more than {max_words} words; raise max_words if executors can hold it."
            )
        embeddings = (
            vocab["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, EMBEDDING_DIM)
        )

        matrices = {name: np.zeros(shape) for name, shape in WEIGHT_SHAPES.items()}
        in_range = " OR ".join(
            f"matrix = '{name}' AND row_no BETWEEN 0 AND {n_rows - 1} AND col_no BETWEEN 0 AND {n_columns - 1}"
            for name, (n_rows, n_columns) in WEIGHT_SHAPES.items()
        )
        for cell in (
            model_weights.filter(in_range)
            .dropDuplicates(["matrix", "row_no", "col_no"])
            .collect()
        ):
            matrices[cell.matrix][cell.row_no, cell.col_no] = cell.weight
        return cls(
            word_vectors.sparkSession.sparkContext.broadcast(
                (vocab["word"], embeddings, matrices)
            )
        )

    def classify_sentences(self, posts: DataFrame) -> DataFrame:
        """Add a ``classes`` array with a sentiment class (0 to 4) for each of ``sentences``, without a shuffle."""
        parameters = self.parameters

        def classify_batch(tokenized: pa.Array) -> pa.Array:
            vocab, embeddings, matrices = parameters.value
            sentences = tokenized.flatten()
            token_ids = pc.index_in(sentences.flatten(), vocab).fill_null(-1).to_numpy()
            sentence_ids = np.repeat(
                np.arange(len(sentences)), sentences.value_lengths().to_numpy()
            )
            lengths = np.bincount(
                sentence_ids[token_ids >= 0], minlength=len(sentences)
            )
            classes = parse_and_classify(
                embeddings[token_ids[token_ids >= 0]], lengths, matrices
            )
            offsets = np.cumsum([0, *tokenized.value_lengths().fill_null(0).to_numpy()])
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), classes)

        return posts.withColumn(
            "classes",
            arrow_udf(classify_batch, "array<int>")(
                transform("sentences", letter_runs)
            ),
        )


def parse_and_classify(
    embeddings: np.ndarray, lengths: np.ndarray, matrices: dict[str, np.ndarray]
) -> np.ndarray:
    """Return each sentence's class, given the concatenated embeddings of all words. Empty sentences are neutral.

    The highest-scoring adjacent pair (leftmost on ties) is merged into its parent until only the root remains.
    Sentences are parsed as one batch: each is added once the longer ones have been reduced to its length.
    """
    w_compose = matrices["compose"]
    w_classify = matrices["classify"]
    offsets = np.cumsum(lengths) - lengths
    nodes = np.zeros((0, max(lengths.max(initial=0), 1), EMBEDDING_DIM))
    sentence_ids = np.zeros(0, np.int64)
    for length in range(nodes.shape[1], 0, -1):
        new_sentence_ids = np.flatnonzero(lengths == length)
        nodes = np.concatenate(
            [nodes, embeddings[offsets[new_sentence_ids, None] + np.arange(length)]]
        )
        sentence_ids = np.concatenate([sentence_ids, new_sentence_ids])
        if length > 1:
            pairs = np.concatenate([nodes[:, :-1], nodes[:, 1:]], axis=2)
            parents = np.tanh(
                np.tensordot(pairs, w_compose[:, :-1], (2, 1)) + w_compose[:, -1]
            )
            scores = parents @ matrices["attach"][0]
            best_idx = (
                scores >= scores.max(axis=1, keepdims=True) - TIE_TOLERANCE
            ).argmax(axis=1)
            nodes = np.where(
                (np.arange(length - 1) < best_idx[:, None])[:, :, None],
                nodes[:, :-1],
                nodes[:, 1:],
            )
            nodes[np.arange(len(best_idx)), best_idx] = parents[
                np.arange(len(best_idx)), best_idx
            ]
    classes = np.full(len(lengths), NEUTRAL_CLASS, np.int32)
    classes[sentence_ids] = (
        nodes[:, 0] @ w_classify[:, :-1].T + w_classify[:, -1]
    ).argmax(axis=1)
    return classes


register_module_by_value(__name__)
