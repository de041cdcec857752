from collections import Counter

import corpus_pipeline
from ringtally.llm.staging import materialize
from tests.llm.corpus import TextGenerator, documents


def test_each_stage_transforms_previous_stage_output(spark):
    generator = TextGenerator(1)
    footer = generator.text(12)
    clean_texts = {
        doc_id: f"{generator.text(60)}\n{generator.text(60)}" for doc_id in range(40)
    }
    rows = [
        (doc_id, f"{clean_texts[doc_id]}\n{footer}", "en", ["a", "b", None][doc_id % 3])
        for doc_id in clean_texts
    ]
    rows += [
        (50, None),
        (51, ""),
        (52, generator.text(100).upper()),
        (53, rows[1][1]),
        (54, clean_texts[2].replace("\n", " ")),
        (None, generator.text(30_000), None, "c"),
        rows[3],
    ]
    docs_df, results = documents(spark, rows), {}
    input_dtypes = docs_df.dtypes

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""), name)
        results[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }
    assert id_counts["quality_rules"] == Counter([*clean_texts, 53, 54, None, 3])
    assert id_counts["line_dedup"] == Counter([*clean_texts, 54, None, 3])
    assert id_counts["near_dedup"] == Counter([*clean_texts, None])
    texts = {
        row.doc_id: row.text for row in results["near_dedup"] if row.doc_id is not None
    }
    assert texts == clean_texts | {0: f"{clean_texts[0]}\n{footer}"}
    assert all(row.n_chars == len(row.text) for row in results["near_dedup"])
    assert set(id_counts["source_mix"].values()) == {1, 2}
    assert id_counts["bpe_encoding"] == id_counts["source_mix"]
    assert all(
        4 * row.n_tokens == len(row.token_ids) > 0 for row in results["bpe_encoding"]
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
