import numpy as np
import pytest
import regex

from tallyworks.operators.feed import build_sentiment_messages, get_tracked_keywords
from tallyworks.operators.recursive_network import (
    WEIGHT_SHAPES,
    EMBEDDING_DIM,
    RecursiveNetwork,
)
from tallyworks.plans.feed import neural_sentence_sentiment
from tallyworks.sources.dataset import read_table
from tests import by_hand
from tests.odd_rows import SUBJECTS, make_edge_case_tables, write_dataset
from tests.support import assert_rows, create_df


@pytest.fixture(scope="module")
def gappy_dir(spark, tmp_path_factory) -> str:
    """Write the edge-case posts and a synthetic model with short vectors, missing weights and out-of-range indices."""
    rng = np.random.default_rng(1)
    words = [*SUBJECTS, "good", "bad", "café", "flight"]
    vectors = [(word, [*rng.normal(size=rng.integers(12, 19)), None]) for word in words]
    weight_rows = [
        (name, *index, rng.normal())
        for name, shape in WEIGHT_SHAPES.items()
        for index in np.ndindex(shape)
    ]
    weight_rows = [row for row in weight_rows if rng.random() < 0.9] + [
        ("attach", 0, 16, 9.0),
        ("other", 0, 0, 9.0),
    ]
    tables = {
        "live_posts": make_edge_case_tables()["live_posts"],
        "word_vectors": vectors,
        "model_weights": weight_rows,
    }
    return write_dataset(tmp_path_factory.mktemp("gappy"), tables)


@pytest.mark.parametrize("data", ["small_dir", "gappy_dir"])
def test_predictions_match_per_sentence_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    vector_rows = by_hand.read_table_rows(data_dir, "word_vectors")
    vectors = {
        word: [value or 0 for value in [*vector, *[0] * EMBEDDING_DIM][:EMBEDDING_DIM]]
        for word, vector in vector_rows
    }
    weights = {
        tuple(key): weight
        for *key, weight in by_hand.read_table_rows(data_dir, "model_weights")
    }
    compose, attach, classify = (
        np.reshape(
            [weights.get((name, *index), 0) for index in np.ndindex(shape)], shape
        )
        for name, shape in WEIGHT_SHAPES.items()
    )

    def predict_class_and_bucket(sentence: str) -> tuple[int, int]:
        nodes = [
            vectors[word]
            for word in regex.findall(r"\p{L}+", sentence.lower())
            if word in vectors
        ]
        while len(nodes) > 1:
            parents = [
                np.tanh(compose @ [*left, *right, 1])
                for left, right in zip(nodes, nodes[1:])
            ]
            best_index = int(np.argmax([attach @ parent for parent in parents]))
            nodes[best_index : best_index + 2] = [parents[best_index]]
        predicted_class = int(np.argmax(classify @ [*nodes[0], 1])) if nodes else 2
        return predicted_class, (0, 0, 3, 5, 5)[predicted_class]

    texts = {
        post_id: text
        for post_id, *_, text in by_hand.read_table_rows(data_dir, "live_posts")
        if text
    }
    expected = [
        (post_id, sentence_no, sentence, *predict_class_and_bucket(sentence))
        for post_id, text in texts.items()
        for sentence_no, sentence in enumerate(by_hand.sentences(text))
    ]
    assert_rows(neural_sentence_sentiment(spark, data_dir), expected)


def test_network_scores_live_messages_and_rejects_oversized_vocabulary(
    spark, small_dir
):
    tables = [
        read_table(spark, small_dir, name) for name in ("word_vectors", "model_weights")
    ]
    # A synthetic post containing only out-of-vocabulary words.
    posts_df = create_df(
        spark, "post_id int, lang string, text string", [(1, "en", "Qqxz 1. 2!")]
    )
    keywords = get_tracked_keywords(
        create_df(spark, "word_lists", [("keyword", "qqxz")])
    )
    messages_df = build_sentiment_messages(
        posts_df, keywords, RecursiveNetwork.load(*tables).classify_sentences
    )
    assert_rows(messages_df, [(1, None, "List(3, 3)")])
    with pytest.raises(ValueError, match="max_words"):
        RecursiveNetwork.load(*tables, max_words=10)
