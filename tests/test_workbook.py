"""The exports in these tests are made up, with broken records on purpose."""

from __future__ import annotations

import csv
import io
import os

import pytest

from stumpline.plans.workbook import import_workbook, records, run_workbook_import
from tests.conftest import data_root


def test_records_are_split_outside_quotes():
    assert list(records('a,b\r\n"x, ""y""\nz",\r\n1,2\n')) == [["a", "b"], ['x, "y"\nz', ""], ["1", "2"]]
    assert list(records('a\n5" tall,"open\nlast')) == [["a"], ['5" tall', '"open'], ["last"]]
    assert list(records("")) == [] and list(records("a,")) == [["a", ""]] and list(records("a\n\nb\r\n")) == [["a"], [""], ["b"]]


def test_tables_quarantine_and_report(spark, scratch_dir):
    batting = ("how_out,runs,batsman_name,round,batting_team,balls\r\n"
               '"c: A ""Bo"" Low\nb: C, D",12.0, Zoë  Hale ,3,1st KYE,-\r\n'
               "how_out,runs,batsman_name,round,batting_team,balls\r\n"
               "not out,7,Cut Short\r\nnot out,1.5,B,n/a,,99999999999\r\nnot out,1,B,2,KYE,3,extra\r\n")
    bowling = "bowler_name,overs,wides,maidens\nA,3.2,1,2.0\nA,3.2,1,2.0\n"
    exports = spark.createDataFrame(
        [(1, 2024, "batting_data", None, batting), (2, 2025, "bowling_data", None, bowling), (3, 2025, "scores", None, "round\n"),
         (4, 2025, "overs", None, "")], "export_id long, season int, tab string, exported_at timestamp, content string")
    found = import_workbook(exports, os.path.join(scratch_dir, "out"))
    rows = sorted(found["batting_data"].collect(), key=lambda r: r.batsman_name)
    assert [(r.batsman_name, r.runs, r.balls, r["round"], r.batting_team, r.sixes, r.how_out) for r in rows] == [
        (" Zoë  Hale ", 12, None, 3, "1st KYE", None, 'c: A "Bo" Low\nb: C, D'), ("B", None, None, None, None, None, "not out")]
    assert [(r.overs, r.wides, r.maidens) for r in found["bowling_data"].collect()] == [(3.2, 1.0, 2)] * 2
    assert sorted((r.export_id, r.tab, len(r.fields)) for r in found["quarantine"].collect()) == [(1, "batting_data", 3), (1, "batting_data", 7)]
    assert {r.tab: (r.records, r.loaded, r.quarantined) for r in found["report"].collect()} == {
        "batting_data": (4, 2, 2), "bowling_data": (2, 2, 0), "scores": (0, 0, 0), "overs": (0, 0, 0)}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_stored_exports(spark, folder):
    base = os.path.join(data_root(), folder)
    want = []
    for r in spark.read.parquet(f"{base}/sheet_exports.parquet").filter("tab = 'batting_data'").collect():
        header, *rows = csv.reader(io.StringIO(r.content, newline=""))
        whole = lambda x: int(x.removesuffix(".0")) if (x or "").removesuffix(".0").isdigit() else None
        for own in rows:
            if len(own) == len(header) and own != header:
                row = dict(zip(header, own))
                want.append((r.export_id, r.season, whole(row["round"]), *[row[c] or None for c in (
                    "grade", "matchup", "opposition", "batting_team", "batsman_name")],
                             *[whole(row.get(c)) for c in ("runs", "balls", "fours", "sixes")], row["how_out"] or None))
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in run_workbook_import(spark, base).collect()) and want
