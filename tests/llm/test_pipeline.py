"""End-to-end test of the corpus pipeline on sample data with injected test cases."""

from collections import Counter
from random import Random

import corpus_pipeline
from claimloom.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    read_sample_rows,
)


def test_stages_handle_injected_cases_and_preserve_clean_documents(spark, sample_dir):
    # All injected texts, including the toxic example, are synthetic.
    base_text = generate_text(Random(12), 3000)
    injected_docs = {
        -1: base_text,
        -2: base_text.upper(),
        -3: base_text + " The end.",
        -4: "You stupid, worthless idiot. What a pathetic loser and moron.",
        **{-10 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    sample = read_sample_rows(sample_dir, "documents")
    rows = [(row["doc_id"], row["text"], row["source"]) for row in sample]
    rows += [(doc_id, text, None) for doc_id, text in injected_docs.items()] * 2 + [
        (None, "x", "a")
    ]
    docs = make_dataframe(spark, rows, "doc_id long, text string, source string")
    id_counts = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        doc_level_df = docs.filter("start = 0") if name == "packing" else docs
        id_counts[name] = Counter(
            row.doc_id for row in doc_level_df.select("doc_id").collect()
        )

    def injected_ids_after(stage_name):
        return injected_docs.keys() & id_counts[stage_name]

    assert injected_ids_after("toxicity") == injected_docs.keys() - {-4}
    assert injected_ids_after("toxicity") - injected_ids_after("exact_dedup") == {
        -2,
        -11,
    }
    assert injected_ids_after("exact_dedup") - injected_ids_after(
        "simhash_near_dedup"
    ) == {-1, -10}
    non_toxic_ids = {
        row["doc_id"]
        for row in read_sample_rows(sample_dir, "labels")
        if not row["toxic"]
    }
    assert len(non_toxic_ids - id_counts["toxicity"].keys()) < 0.02 * len(non_toxic_ids)
    assert set(id_counts["exact_dedup"].values()) == {1}
    assert (
        id_counts["mixing"].keys()
        <= id_counts["simhash_near_dedup"].keys()
        < id_counts["exact_dedup"].keys()
    )
    assert set(id_counts["mixing"].values()) == {1, 2}
    assert id_counts["packing"] == id_counts["mixing"]
