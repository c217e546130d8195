import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyworks.llm.documents import materialize
from tests.llm.made_up import (
    make_document_rows,
    create_documents_df,
    generate_low_quality_text,
    make_edge_case_documents,
    generate_prose,
    words_of,
    write_corpus,
)
from tests.support import assert_rows, collect_sorted_rows


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(21)
    clean_texts = [generate_prose(rng, 6) for _ in range(400)]
    rewrapped_text = " ".join(clean_texts[1].split())
    texts = [
        *(f"{text}\nSign up for our letter!" for text in clean_texts),
        clean_texts[0],
        rewrapped_text,
    ]
    rows = (
        make_document_rows(
            [*texts, *(generate_low_quality_text(rng) for _ in range(60))]
        )
        + make_edge_case_documents()
    )
    data_dir = write_corpus(tmp_path, [], [(doc_id, 1, 0) for doc_id in range(300)])

    docs = create_documents_df(spark, rows)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        input_docs = docs
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_docs.dtypes or name == "packing"
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in output if row.doc_id in range(1000))
        for name, output in outputs.items()
    }

    assert sorted(id_counts["quality_rules"]) == list(range(402))
    assert sorted(id_counts["line_dedup"]) == [*range(400), 401]
    assert [row.doc_id for row in outputs["line_dedup"] if "Sign up" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in outputs["line_dedup"])
    assert sorted(id_counts["near_duplicates"]) == list(range(400))
    assert (
        max(id_counts["source_mix"].values()) in (2, 3)
        and id_counts["source_mix"].keys() <= id_counts["near_duplicates"].keys()
    )
    assert all(words_of(row.text) for row in outputs["source_mix"])
    packed_id_counts = Counter(
        row.doc_id for row in outputs["packing"] if row.start == 0
    )
    assert packed_id_counts == Counter(row.doc_id for row in outputs["source_mix"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_null_and_blank_rows(spark, empty_dir, name, stage):
    rows = [
        (None,) * 5,
        (None,) * 5,
        (1, "", None, None, 0),
        (2, " \n", "xx", "s", None),
    ]
    result = stage(spark, create_documents_df(spark, rows), empty_dir)
    if name == "packing":
        assert_rows(
            result.select("doc_id", "offset", "length"),
            [(2, 0, 3), (None, 3, 1), (None, 4, 1), (1, 5, 1)],
        )
    else:
        expected = create_documents_df(
            spark, {"line_dedup": rows, "near_duplicates": rows[1:]}.get(name, [])
        )
        assert result.dtypes == expected.dtypes
        assert_rows(
            result.drop("n_chars"), collect_sorted_rows(expected.drop("n_chars"))
        )


def test_pipeline_handles_empty_corpus(spark, empty_dir):
    packed = corpus_pipeline.run(spark, empty_dir)
    assert {"doc_id", "ids", "sequence_id", "offset"} <= {
        *packed.columns
    } and packed.collect() == []
