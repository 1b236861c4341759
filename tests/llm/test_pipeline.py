"""All stages of the corpus pipeline in a row, on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_take_odd_documents(spark, tmp_path):
    r = random.Random(1)
    prose = lambda count: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 9))) for _ in range(count))
    item, texts = prose(30), [prose(120) for _ in range(8)]
    texts += [texts[0], f"{texts[1]} more", f"{prose(60)} {item} {prose(60)}", None, "", "too short"]
    rows = [(k, text, "web", k) for k, text in enumerate(texts)] + [(2, texts[2], "web", 2), (None, texts[3], None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = corpus_pipeline.stored(stage(spark, documents, str(tmp_path)))
        assert documents.columns == ["doc_id", "text", "source", "n_lines"], name
        assert documents.where("n_lines != doc_id").isEmpty(), name
    kept = corpus_pipeline.byte_level_bpe(spark, documents, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in kept) == list(range(8))
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in kept)
