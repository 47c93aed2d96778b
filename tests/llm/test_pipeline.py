"""The corpus pipeline, stage by stage, over small tables and odd rows."""

import re

import pytest

import corpus_pipeline
from tempora.llm import host_rules
from tempora.workspace import RunFolder


@pytest.mark.parametrize("table", ["documents", "odd_docs", "no_docs"])
def test_stages(table, request, spark, sf0001):
    docs, run = request.getfixturevalue(table).select(*corpus_pipeline.DOCUMENT), RunFolder(spark, "stages")
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.collect()
        docs = run.write(stage(spark, docs, sf0001), f"stage-{i}")
        rows = docs.collect()
        if name == "quality rules":
            good = [r for r in before if len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) >= 50 and host_rules.text_counts(r.text)[4] * 2 <= host_rules.text_counts(r.text)[0]]
            assert sorted(r.text for r in rows) == sorted(r.text for r in good)
        if name == "near duplicates":
            assert len({(r.doc_id, r.text) for r in rows}) == len(rows)
            assert {r.text for r in rows} <= {r.text for r in before}
        if name == "repeated passages":
            assert len(rows) == len(before)
            assert all(r.n_chars == len(r.text) for r in rows)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == corpus_pipeline.DOCUMENT
            assert table != "documents" or rows
    assert {r.doc_id for r in rows} == {r.doc_id for r in before}


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(3, text), (1, text), (1, text), (None, text), (7, text + " more"), (9, "something else " * 3), (None, None), (4, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    assert sum((r.text or "").startswith("word0") for r in kept) in (1, 2)
    assert sum(not r.text for r in kept) == 1
    assert sum((r.text or "").startswith("something") for r in kept) == 1
