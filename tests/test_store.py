"""Store import/export: an exact JSON round trip and malformed exported documents."""

import datetime as dt
import glob
import json

from boardlake import jobs
from boardlake.operators import store as K
from boardlake.schema import DOC_EXPORTS
from boardlake.session import new_output_dir

T = dt.datetime(2020, 9, 1)


def test_export_json_round_trip(spark, small_dir):
    posts = {r.source_url: r.asDict(recursive=True) for r in jobs.posts(spark, small_dir).collect()}
    path = new_output_dir(spark, "test-export")
    docs = K.export_json(jobs.posts(spark, small_dir))
    K.write_json_lines(docs, path)
    lines = [line for f in glob.glob(path.replace("file:", "") + "/part-*") for line in open(f, encoding="utf-8")]
    assert len(lines) == len(posts)
    by_url = {}
    for line in lines:
        doc = json.loads(line)
        assert set(doc) == {"author", "board", "title", "@timestamp", "article", "ip", "url", "id", "push"}
        by_url.setdefault(doc["url"], []).append(doc)
    for p in posts.values():
        doc = next(d for d in by_url[p["url"]] if d["article"] == p["article"] and d["title"] == p["title"])
        assert doc["@timestamp"] == p["ts"].strftime("%Y-%m-%dT%H:%M:%S")
        assert doc["push"] == p["push"]
        assert all(doc[k] == p[k] for k in ("author", "board", "ip", "id"))


def exports(spark, rows):
    return spark.createDataFrame([(i, k, s, T + dt.timedelta(days=d)) for i, k, s, d in rows], DOC_EXPORTS)


def test_import_rules_on_made_up_documents(spark):
    good = {"author": "u1 (n)", "@timestamp": "2020-01-02T03:04:05", "url": "https://forum.example/bbs/A/M.1.html"}
    rows = [
        ("arch_2020-01-02", "k1", json.dumps(good), 0),
        # Exported twice: the later export wins.
        ("arch_2020-01-02", "k2", json.dumps({**good, "title": "old"}), 0),
        ("arch_2020-01-02", "k2", json.dumps({**good, "title": "new", "push": None}), 1),
        # Made-up malformed documents.
        ("arch_2020-01-02", "k3", json.dumps(good)[:-5], 0),
        ("arch_2020-01-02", "k4", json.dumps({**good, "@timestamp": "2020/01/02 03:04:05"}), 0),
        ("arch_2020-01-02", "k5", json.dumps({**good, "@timestamp": "2020-02-30T00:00:00"}), 0),
        ("arch_2020-13-40", "k6", json.dumps(good), 0),
        ("nodate", "k7", json.dumps(good), 0),
        ("arch_multi_2020-01-03", "k8", json.dumps({**good, "push": [{"push_tag": "推", "push_userid": "u"}]}), 0),
    ]
    df = exports(spark, rows)
    got = {r.doc_key: r for r in K.import_store_export(df).collect()}
    assert set(got) == {"k1", "k2", "k8"}
    assert got["k2"].title == "new" and got["k2"].push == []
    assert got["k8"].root == "arch_multi" and got["k8"].day == dt.date(2020, 1, 3)
    assert got["k8"].push[0].push_ip is None and got["k8"].push[0].push_tag == "推"
    assert got["k1"].ts == dt.datetime(2020, 1, 2, 3, 4, 5) and got["k1"].source_url == good["url"]
    rejected = {r.doc_key for r in K.export_rejects(df).collect()}
    assert rejected == {"k3", "k4", "k5", "k6", "k7"}
    assert K.scan_posts(K.import_store_export(df), "arch*").count() == 3
    assert K.scan_posts(K.import_store_export(df), "arch_2*").count() == 2
