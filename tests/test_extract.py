"""Extraction rules on small built pages (see ``pages_fixture``)."""

from __future__ import annotations

from stumpline.sources import extract as X
from tests.pages_fixture import BASE, pages_frame


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_match_header_keeps_completed_whole_matches(spark):
    h = X.extract_match_header(pages_frame(spark))
    got = rows(h, "url", "innings_no", "batting_team", "opposition", "matchup", "grade", "round")
    m1, m2, m5 = f"{BASE}/match/1", f"{BASE}/match/2", f"{BASE}/match/5"
    # match 5's latest fetch (its second tab) is complete, so its header is kept
    assert got == [
        (m1, 1, "CAS", "RIC", "CAS vs RIC", "1st", 3), (m1, 2, "RIC", "CAS", "CAS vs RIC", "1st", 3),
        (m2, 1, "1st MEL", "1st STK", "1st MEL vs 1st STK", "2nd", 4),
        (m2, 2, "1st STK", "1st MEL", "1st MEL vs 1st STK", "2nd", 4),
        (m2, 3, "2nd MEL", "1st STK", "1st MEL vs 1st STK", "2nd", 4),
        (m2, 4, "2nd STK", "1st MEL", "1st MEL vs 1st STK", "2nd", 4),
        (m5, 1, "CAS", "RIC", "CAS vs RIC", "1st", 6), (m5, 2, "RIC", "CAS", "CAS vs RIC", "1st", 6),
    ]


def test_scores_parse_declarations(spark):
    s = X.extract_scores(pages_frame(spark))
    got = rows(s.where(s.url == f"{BASE}/match/2"), "innings_no", "total_runs", "total_wickets")
    assert got == [(1, 311, "9d"), (2, 250, "10"), (3, 90, "10"), (4, 218, "10")]
    got1 = rows(s.where(s.url == f"{BASE}/match/1"), "innings_no", "total_runs", "total_wickets")
    assert got1 == [(1, 154, "9"), (2, 156, "5")]


def test_overs_blocks_and_bowlers(spark):
    o = X.extract_overs(pages_frame(spark))
    got = rows(o.where(o.url == f"{BASE}/match/1"), "innings_no", "block_pos", "over_num", "bowler_for_row",
               "runs", "wickets", "current_batting", "opposition")
    assert got == [
        (1, 1, 2, "A Ray", 8, 1, "CAS", "RIC"),
        (1, 2, 1, "C Dee", 0, 0, "CAS", "RIC"),
        (1, 3, -1, "", 0, 0, "CAS", "RIC"),
        (2, 1, 1, "A", 3, 0, "RIC", "CAS"),  # the later, complete refetch of tab 2 wins
    ]


def test_parse_scores_every_fetch(spark):
    p = X.parse_scores(pages_frame(spark))
    texts = {(r.score_text, r.runs, r.wickets) for r in p.collect()}
    assert ("9d-311", "311", "9d") in texts and ("218d", "218", "10") in texts and ("100", "100", "10") in texts


def test_batting_rows(spark):
    b = X.extract_batting(pages_frame(spark))
    got = rows(b.where(b.innings_no == 1), "row_pos", "batsman_name", "runs", "balls", "fours", "sixes", "how_out",
               "batting_team", "opposition")
    assert got == [
        (1, "Ann Lee", 52, 60, 6, 1, "c: X b: Y", "CAS", "RIC"),
        (2, "Bo Kim", 45, 40, 2, 0, "not out", "CAS", "RIC"),
        (3, "Cy Fox", None, None, None, None, "did not bat", "CAS", "RIC"),
        (7, "Dee Roe", None, 3, None, None, "b: Y", "CAS", "RIC"),
    ]
    # the abandoned match's scorecard is not extracted
    assert b.where(b.url.contains("/match/3")).count() == 0


def test_bowling_rows(spark):
    w = X.extract_bowling(pages_frame(spark))
    got = rows(w.where(w.innings_no == 1), "row_pos", "bowler_name", "overs", "maidens", "runs", "wickets", "wides",
               "no_balls", "bowling_team", "opposition")
    assert got == [(1, "Ed Poe", 3.2, 0, 14, 2, 1.0, 0.0, "RIC", "CAS"),
                   (2, "Fay Dix", 3.4, 1, 26, 1, None, None, "RIC", "CAS")]


def test_fixtures_sections(spark):
    f = X.extract_fixtures(pages_frame(spark))
    got = rows(f, "round", "match_name", "match_url")
    assert got == [(3, "Carlton 1st XI V Richmond 1st XI", f"{BASE}/match/1"), (4, "A V B", f"{BASE}/match/3")]


def test_leaderboard_and_ladder(spark):
    lb = X.extract_leaderboards(pages_frame(spark))
    assert rows(lb, "row_pos", "board", "rank", "player", "club", "stat", "avg") == [
        (1, "batting", 1, "Lee, Ann", "Carlton CC", 520, 43.3), (3, "batting", 2, "Søren, Ash", "", 300, None)]
    ld = X.extract_ladder(pages_frame(spark))
    assert rows(ld, "position", "team", "played", "points", "nrr", "wins", "losses", "draws") == [
        (1, "Carlton 1st XI", 16, 97.0, -0.887, 16, 0, 0), (2, "Richmond 1st XI", 15, 76.0, 0.772, 12, None, None)]


def test_pages_are_parsed_a_few_at_a_time():
    import pyarrow as pa

    from stumpline.sources.pages import PAGES_AT_ONCE, small_batches

    parts = list(small_batches([pa.record_batch({"id": list(range(n))}) for n in (130, 0, 7)]))
    assert max(p.num_rows for p in parts) <= PAGES_AT_ONCE
    assert [i for p in parts for i in p.column("id").to_pylist()] == [*range(130), *range(7)]
