"""Feed jobs and the page stream: statuses, reruns, replays and restarts."""

from __future__ import annotations

import datetime
import os
from stumpline.sources.tables import schema
from stumpline.streaming.incremental import incremental_ingest, loaded_rows
from tests.pages_fixture import BASE, pages


def _empty_ledger(spark):
    return spark.createDataFrame([], schema("ledger"))


def _bag(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _write_source(spark, folder, rows, name):
    spark.createDataFrame(rows, schema("crawl_pages")).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, name))


def test_a_corrected_fetch_replaces_its_match(spark, scratch_dir):
    rows = pages()
    # Match 1 is fetched again, each tab later than before and with other runs in its overs.
    own = [r for r in rows if r[1] == f"{BASE}/match/1"]
    newest = max(r[7] for r in rows)
    latest = {r[5]: r for r in sorted(own, key=lambda r: (r[7], r[0]))}
    fixed = [(1000 + i, *r[1:7], newest + datetime.timedelta(hours=1 + i), *r[8:]) for i, r in enumerate(latest.values())]
    html = [f.name for f in schema("crawl_pages").fields].index("html")
    fixed = [(*r[:html], r[html].replace("Over 1<", "Over 31<"), *r[html + 1:]) for r in fixed]
    assert any("Over 31<" in r[html] for r in fixed)
    src, root, cp = (os.path.join(scratch_dir, n) for n in ("src", "tables", "cp"))
    glob = os.path.join(src, "*", "p")
    _write_source(spark, os.path.join(src, "a"), rows, "p")
    incremental_ingest(spark, glob, _empty_ledger(spark), root, cp)
    before = _bag(loaded_rows(spark, root, "overs"))
    _write_source(spark, os.path.join(src, "b"), fixed, "p")
    incremental_ingest(spark, glob, _empty_ledger(spark), root, cp)
    after = _bag(loaded_rows(spark, root, "overs"))
    name = [f.name for f in schema("overs").fields].index("over_num")
    assert len(after) == len(before) and sum(r[name] == 31 for r in after) > sum(r[name] == 31 for r in before) == 0
    # All pages at once, from a checkpoint of their own, give the same tables.
    incremental_ingest(spark, glob, _empty_ledger(spark), os.path.join(scratch_dir, "t2"), os.path.join(scratch_dir, "cp2"))
    for table in ("overs", "scores", "batting", "bowling"):
        assert _bag(loaded_rows(spark, os.path.join(scratch_dir, "t2"), table)) == _bag(loaded_rows(spark, root, table))
