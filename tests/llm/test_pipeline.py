"""The whole corpus pipeline on tables with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline
from visitflow.llm.queries import read_table

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_every_stage_works_on_what_the_one_before_kept(spark, monkeypatch):
    kept = {}

    def noted(name, function):
        def run(spark, docs, folder):
            kept[name] = docs.cache()
            return function(spark, docs, folder)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [noted(*s) for s in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, ODD)
    documents = read_table(spark, ODD, "documents")
    assert list(kept) == ["toxicity", "quality", "near duplicates", "mixing", "packing"]
    assert all(docs.columns == documents.columns for docs in kept.values())
    counts = [docs.count() for docs in kept.values()]
    assert documents.count() == counts[0] > counts[1] >= counts[2] > counts[3] > 0
    for before, after in zip(list(kept.values()), list(kept.values())[1:], strict=False):
        assert after.select("doc_id", "text").distinct().exceptAll(before.select("doc_id", "text").distinct()).isEmpty()
    # Every document that reaches the last stage is packed as often as it got there.
    packed = pieces.where("piece = 0").groupBy("doc_id").count()
    assert sorted(map(tuple, packed.collect()), key=repr) == sorted(map(tuple, kept["packing"].groupBy("doc_id").count().collect()), key=repr)
