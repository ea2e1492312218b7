"""Streaming jobs: the result after all rows arrived is independent of
micro-batch boundaries and survives a stop and restart from the checkpoint."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from shelfwise.plans.reference_sql import reference_sql
from shelfwise.sources import tables
from shelfwise.plans import changes
from tests.compare import diff, duckdb_views

PARTS = 5


def split_table(src_dir, table, out_dir, parts=PARTS):
    """Write a table as ``parts`` files in order of arrival, oldest first."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("loaded_at")
    os.makedirs(out_dir, exist_ok=True)
    size = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), name)
        os.utime(name, (1_000_000 + i, 1_000_000 + i))
        names.append(name)
    return names


@pytest.fixture(scope="module")
def staged(odd, tmp_path_factory):
    root = tmp_path_factory.mktemp("arrivals")
    return {t: split_table(odd, t, str(root / f"all-{t}")) for t in ("reviews", "product_updates")}


def deliver(files, upto, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy2(f, target)


@pytest.fixture(scope="module")
def oracle(odd):
    return duckdb_views(odd)


def emitted(spark, path, *keys):
    """Batches in which each finished window was emitted."""
    rows = spark.read.parquet(f"{path}/finished").groupBy(*keys).count().collect()
    return {tuple(r)[:-1]: r["count"] for r in rows}


def test_history_in_parts(spark, staged, oracle, odd, tmp_path):
    path, base = str(tmp_path / "history"), tables.products(spark, odd)
    feed = [spark.read.parquet(f) for f in staged["product_updates"]]
    everything = changes.extend_history(base, feed[0].unionByName(feed[1]), path)
    before = {r.asin: r.batch_id for r in spark.read.parquet(f"{path}/intervals").select("asin", "batch_id").collect()}
    later = feed[2].unionByName(feed[3]).unionByName(feed[4]).unionByName(feed[0])
    n = changes.extend_history(base.limit(0), later, path)
    assert 0 < n < everything
    assert diff(changes.read_history(spark, path), oracle, reference_sql("catalog_history"), 7) is None
    written = {r.asin for r in spark.read.parquet(f"{path}/intervals").where("batch_id = 1").select("asin").collect()}
    known = {r.update_id for f in feed[:2] for r in f.select("update_id").collect()}
    new = [r for f in feed[2:] for r in f.collect() if r.update_id not in known]
    assert {r.asin for r in new if r.op.lower() == "upsert"} <= written - {None} <= {r.asin for r in new}
    assert before.keys() - written
    assert changes.extend_history(base, later, path) == 0
