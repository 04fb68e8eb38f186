"""Jobs whose answer SQL can state, compared with DuckDB over the same tables."""

import os

import duckdb
import pytest

from boardlake import jobs
from boardlake.operators.history import DUPLICATE_DOCUMENTS_SQL, MISROUTED_DOCUMENTS_SQL
from boardlake.sources.captures import CLASSIFY_CAPTURES_SQL, LATEST_CAPTURE_PER_URL_SQL

CASES = [
    ("classify_captures", CLASSIFY_CAPTURES_SQL),
    ("latest_capture_per_url", LATEST_CAPTURE_PER_URL_SQL),
    ("duplicate_documents", DUPLICATE_DOCUMENTS_SQL),
    ("misrouted_documents", MISROUTED_DOCUMENTS_SQL),
]


def duck(data_dir, sql):
    con = duckdb.connect()
    for name in ("captures", "doc_exports"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", CASES)
def test_job_equals_sql(spark, name, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cols, want = duck(data_dir, sql)
    got = getattr(jobs, name)(spark, data_dir).select(*cols).collect()
    assert sorted(tuple(r) for r in got) == sorted(tuple(r) for r in want)
