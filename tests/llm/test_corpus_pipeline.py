"""The corpus pipeline stage by stage over a small table: each decision takes effect in what is left."""

import re

import corpus_pipeline
from boardlake.llm.decontamination import find_passages
from boardlake.llm.jobs import read
from boardlake.llm.secret_scan import secret_report
from boardlake.llm.simhash import simhash_groups
from boardlake.session import materialize


def test_every_stage_takes_effect(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    columns, left = docs.columns, {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = left[name] = materialize(stage(spark, docs, small_dir), "test-stage")
        if name != "packing":
            assert docs.columns == columns
    names = list(left)
    ids = [{r.doc_id for r in left[n].select("doc_id").collect()} for n in names]
    assert all(a >= b for a, b in zip(ids, ids[1:], strict=False)) and ids[-1]

    bad = {r.doc_id for r in read(spark, small_dir, "labels").where("quality = 0").collect()}
    good = {r.doc_id for r in read(spark, small_dir, "labels").where("quality = 1").collect()}
    assert len(ids[1] & bad) <= 0.1 * len(bad) and len(good - ids[1]) <= 0.1 * len(good)
    groups = {r.doc_id: r.component_id for r in simhash_groups(left[names[1]]).collect()}
    assert {groups[d] for d in ids[2]} == set(groups.values()) and len(ids[2]) == len(set(groups.values()))
    assert find_passages(left[names[3]], read(spark, small_dir, "benchmark")).where("contaminated").isEmpty()
    spans = secret_report(left[names[4]]).select("spans").collect()
    assert not any(re.search("access|assign", r.spans) for r in spans)

    pieces = left["packing"].collect()
    assert all(len(p.ids) == p.length <= 2048 for p in pieces)
    for doc in ids[4]:
        mine = sorted((p.start, p.length, p.doc_tokens) for p in pieces if p.doc_id == doc)
        assert sum(n for _, n, _ in mine) == mine[0][2] and mine[0][0] == 0
