"""Tables written between steps go once nothing reads them."""

from __future__ import annotations

import os
import random
from urllib.parse import urlparse

import corpus_pipeline
from gradpath.llm.scratch import discard


def _stored_bytes(spark) -> int:
    root = urlparse(spark.sparkContext.getCheckpointDir()).path
    return sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(root) for name in names)


def test_pipeline_keeps_only_the_last_result(spark, tmp_path, monkeypatch):
    text = "".join(random.Random(4).choices("abcdefgh ", k=500_000))
    given = spark.createDataFrame([(1, text)], "doc_id long, text string")
    given.write.parquet(str(tmp_path / "documents.parquet"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [(str(k), lambda spark, documents, folder: documents) for k in range(4)])
    before = _stored_bytes(spark)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert _stored_bytes(spark) - before < len(text)
    discard(spark.read.parquet(str(tmp_path / "documents.parquet")))  # not written by ``stored``
    assert result.first().text == text == spark.read.parquet(str(tmp_path / "documents.parquet")).first().text
