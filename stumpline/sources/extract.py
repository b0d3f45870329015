"""Extraction jobs: stored pages to the fixture, match, scorecard, leaderboard and
ladder tables.

Each function takes the stored-pages DataFrame (``crawl_pages`` layout) and returns
typed rows.  Pages are filtered by kind, parsed once (``parse_pages``), reduced to the
latest fetch per page and innings tab, and the rules below are native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import commentary_bowler, grade_code, normalize_team, score_runs, score_wickets, strip_ws
from stumpline.sources.pages import latest_fetch, parse_pages
from stumpline.sources.tables import read_table

INT_TEXT = r"^[+-]?\d+$"
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def as_int(text: Column) -> Column:
    """Integer value of trimmed text, null when it is not an integer."""
    t = strip_ws(text)
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def as_number(text: Column) -> Column:
    """Numeric value of trimmed text as a double, null when it is not a number."""
    t = strip_ws(text)
    return F.when(t.rlike(NUMBER_TEXT), t.try_cast("double"))


def _label(toggle: Column) -> Column:
    """Batting label of an innings toggle: its first span, else the label's first line."""
    first_line = F.get(F.split(strip_ws(toggle["text"]), "\n"), 0)
    return strip_ws(F.when(F.size(toggle["spans"]) > 0, F.get(toggle["spans"], 0)).otherwise(first_line))


def _score_text(toggle: Column) -> Column:
    """Score text of an innings toggle: its second span, else the label's second line."""
    second_line = F.get(F.split(strip_ws(toggle["text"]), "\n"), 1)
    text = F.when(F.size(toggle["spans"]) > 1, F.get(toggle["spans"], 1)).otherwise(second_line)
    return F.coalesce(strip_ws(text), F.lit(""))


def _opposition(label: Column, first: Column, second: Column) -> Column:
    """The other side of a two-team match, comparing labels without their ordinal prefix."""
    return F.when(normalize_team(label) == normalize_team(first), second).otherwise(first)


def match_pages(pages: DataFrame) -> DataFrame:
    """Every stored match-page fetch, parsed."""
    return parse_pages(pages.where(F.col("kind") == "match"), "match")


def completed_matches(parsed_matches: DataFrame) -> DataFrame:
    """Latest fetch of each completed match page, with its labels and match context.

    Kept: status neither ABANDONED nor UPCOMING, HTML complete, at least two toggles.
    """
    head = latest_fetch(parsed_matches, ["url"])
    status = F.coalesce(F.col("status"), F.lit(""))
    kept = head.where(~status.contains("ABANDONED") & ~status.contains("UPCOMING") & F.col("complete")
                      & (F.size("toggles") >= 2))
    labels = F.transform("toggles", _label)
    return kept.select(
        "url", "round", grade_code(F.array_join("teams", " ")).alias("grade"), "toggles",
        labels.alias("labels"),
        F.concat_ws(" vs ", F.get(labels, 0), F.get(labels, 1)).alias("matchup"))


def _header_rows(completed: DataFrame) -> DataFrame:
    x = completed.select("url", "round", "grade", "matchup", "labels",
                         F.posexplode("toggles").alias("pos", "toggle"))
    label = _label(F.col("toggle"))
    return x.select("url", "round", "grade", "matchup", (F.col("pos") + 1).cast("int").alias("innings_no"),
                    label.alias("batting_team"),
                    _opposition(label, F.get("labels", 0), F.get("labels", 1)).alias("opposition"),
                    _score_text(F.col("toggle")).alias("score_text"))


def extract_match_header(pages: DataFrame) -> DataFrame:
    """One row per innings toggle of each completed match page."""
    return _header_rows(completed_matches(match_pages(pages))).select(
        "url", "round", "grade", "matchup", "innings_no", "batting_team", "opposition")


def _score_columns(score_text: Column):
    return as_int(score_runs(score_text)).alias("total_runs"), score_wickets(score_text).alias("total_wickets")


def extract_scores_from(completed: DataFrame) -> DataFrame:
    h = _header_rows(completed)
    runs, wickets = _score_columns(F.col("score_text"))
    return h.select("url", "round", "grade", "matchup", "opposition", "batting_team", runs, wickets, "innings_no")


def extract_scores(pages: DataFrame) -> DataFrame:
    """One innings-score row per toggle of each completed match page."""
    return extract_scores_from(completed_matches(match_pages(pages)))


def _innings_context(completed: DataFrame) -> DataFrame:
    """Per completed match url and innings number: batting label and resolved opposition."""
    return _header_rows(completed).select("url", "innings_no", "round", "grade", "matchup", "batting_team",
                                          "opposition")


def _count_or_zero(text: Column) -> Column:
    t = strip_ws(text)
    return F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(as_int(t))


def extract_overs_from(parsed_matches: DataFrame, completed: DataFrame) -> DataFrame:
    tabs = latest_fetch(parsed_matches.where(F.col("innings_no").isNotNull()), ["url", "innings_no"])
    ctx = _innings_context(completed)
    x = (tabs.select("url", "innings_no", F.posexplode("blocks").alias("pos", "b"))
         .join(ctx, ["url", "innings_no"]))
    title_num = F.regexp_extract(F.col("b.title"), r"(?i)Over\s+(\d+)", 1)
    return x.select(
        "url", "innings_no", (F.col("pos") + 1).cast("int").alias("block_pos"), "round", "grade", "matchup",
        "opposition", F.col("batting_team").alias("current_batting"),
        F.when(title_num != "", title_num.try_cast("int")).otherwise(F.lit(-1)).alias("over_num"),
        commentary_bowler(F.col("b.summary"), F.col("b.first_message")).alias("bowler_for_row"),
        _count_or_zero(F.col("b.runs")).alias("runs"), _count_or_zero(F.col("b.wickets")).alias("wickets"))


def extract_overs(pages: DataFrame) -> DataFrame:
    """One over row per over block on each innings tab of completed match pages."""
    parsed = match_pages(pages)
    return extract_overs_from(parsed, completed_matches(parsed))


def scorecard_pages(pages: DataFrame) -> DataFrame:
    """Latest complete fetch of each scorecard innings tab, parsed, with its match url."""
    parsed = parse_pages(pages.where(F.col("kind") == "scorecard"), "scorecard")
    tabs = latest_fetch(parsed.where(F.col("innings_no").isNotNull()), ["url", "innings_no"])
    return tabs.where(F.col("complete")).withColumn("match_url", F.regexp_replace("url", "/scorecard$", ""))


def _scorecard_rows(cards: DataFrame, completed: DataFrame, table_index: int) -> DataFrame:
    ctx = _innings_context(completed).withColumnRenamed("url", "match_url")
    x = (cards.select("url", "match_url", "innings_no",
                      F.posexplode(F.coalesce(F.get("tables", table_index), F.array().cast("array<array<string>>")))
                      .alias("pos", "cells"))
         .join(ctx, ["match_url", "innings_no"]))
    cells = F.transform("cells", strip_ws)
    return x.select("url", "innings_no", (F.col("pos") + 1).cast("int").alias("row_pos"), "round", "grade",
                    "matchup", "batting_team", "opposition", cells.alias("cells"))


def extract_batting_from(cards: DataFrame, completed: DataFrame) -> DataFrame:
    x = _scorecard_rows(cards, completed, 0)
    name = F.get("cells", 0)
    keep = ((F.size("cells") >= 2) & (name != "") & ~name.rlike(r"^\d")
            & ~F.upper(name).isin("EXTRAS", "TOTAL", "DNB"))
    how_out = F.get("cells", 1)
    dnb = F.lower(how_out).contains("did not bat")

    def num(i, clean=None):
        cell = F.get("cells", i)
        if clean:
            cell = F.regexp_replace(cell, clean, "")
        return F.when(dnb, F.lit(None).cast("int")).otherwise(as_int(cell))

    return x.where(keep).select(
        "url", "innings_no", "row_pos", "round", "grade", "matchup", "opposition", "batting_team",
        name.alias("batsman_name"), num(2, r"\*").alias("runs"), num(3).alias("balls"), num(4).alias("fours"),
        num(5).alias("sixes"), how_out.alias("how_out"))


def extract_batting(pages: DataFrame) -> DataFrame:
    """One batting row per batter row of the first table of each scorecard innings page."""
    return extract_batting_from(scorecard_pages(pages), completed_matches(match_pages(pages)))


def extract_bowling_from(cards: DataFrame, completed: DataFrame) -> DataFrame:
    x = _scorecard_rows(cards, completed, 1)
    name = F.get("cells", 0)
    keep = (F.size("cells") >= 2) & (name != "") & ~name.rlike(r"^\d")
    m = completed.select(F.col("url").alias("match_url"), F.col("labels"))
    x = x.join(m, F.regexp_replace(x["url"], "/scorecard$", "") == m["match_url"])
    bowling_team = _opposition(F.col("batting_team"), F.get("labels", 0), F.get("labels", 1))
    return x.where(keep).select(
        "url", "innings_no", "row_pos", "round", "grade", "matchup",
        F.col("batting_team").alias("opposition"), bowling_team.alias("bowling_team"),
        name.alias("bowler_name"), as_number(F.get("cells", 1)).alias("overs"),
        as_int(F.get("cells", 2)).alias("maidens"), as_int(F.get("cells", 3)).alias("runs"),
        as_int(F.get("cells", 4)).alias("wickets"), as_number(F.get("cells", 6)).alias("wides"),
        as_number(F.get("cells", 7)).alias("no_balls"))


def extract_bowling(pages: DataFrame) -> DataFrame:
    """One bowling row per bowler row of the second table of each scorecard innings page."""
    return extract_bowling_from(scorecard_pages(pages), completed_matches(match_pages(pages)))


def extract_fixtures(pages: DataFrame) -> DataFrame:
    """One row per match card on the latest fetch of each fixture listing page.

    A section's round is the number after ``Round`` in its header; sections without
    one are skipped, and when a round repeats on a page only its last section counts.
    Cards missing the home or away team name are skipped.
    """
    parsed = latest_fetch(parse_pages(pages.where(F.col("kind") == "fixtures"), "fixtures"), ["url"])
    sec = parsed.select(F.col("url").alias("grade_url"), F.posexplode("sections").alias("spos", "s"))
    rnd = F.regexp_extract(F.col("s.header"), r"(?i)Round\s+(\d+)", 1)
    sec = sec.where(rnd != "").select("grade_url", "spos", rnd.cast("int").alias("round"), F.col("s.cards").alias("cards"))
    last = sec.groupBy("grade_url", "round").agg(F.max("spos").alias("spos"))
    cards = sec.join(last, ["grade_url", "round", "spos"], "left_semi").select(
        "grade_url", "round", F.explode("cards").alias("c"))
    return cards.where(F.col("c.home").isNotNull() & F.col("c.away").isNotNull()).select(
        "grade_url", "round", F.concat(strip_ws(F.col("c.home")), F.lit(" V "), strip_ws(F.col("c.away"))).alias("match_name"),
        F.col("c.href").alias("match_url"))


def extract_leaderboards(pages: DataFrame) -> DataFrame:
    """Rank, player, club, grade and two statistics per row of the latest leaderboard pages."""
    stats = pages.where(F.col("kind").isin("batting_stats", "bowling_stats"))
    parsed = latest_fetch(parse_pages(stats, "stats"), ["url"])
    x = parsed.select("url", "kind", "grade", F.posexplode("rows").alias("pos", "r")).where(F.col("r.has_th"))
    return x.select(
        "url", (F.col("pos") + 1).cast("int").alias("row_pos"),
        F.when(F.col("kind") == "batting_stats", "batting").otherwise("bowling").alias("board"),
        F.regexp_extract(F.col("r.index"), r"(\d+)", 1).try_cast("int").alias("rank"),
        F.coalesce(strip_ws(F.col("r.name")), F.lit("")).alias("player"),
        F.coalesce(strip_ws(F.col("r.club")), F.lit("")).alias("club"),
        "grade", as_int(F.get("r.cells", 0)).alias("stat"), as_number(F.get("r.cells", 1)).alias("avg"))


def extract_ladder(pages: DataFrame) -> DataFrame:
    """Position, team, grade and six standings figures per row of the latest ladder pages."""
    parsed = latest_fetch(parse_pages(pages.where(F.col("kind") == "ladder"), "ladder"), ["url"])
    x = parsed.select("url", "grade", F.posexplode("rows").alias("pos", "r")).where(F.col("r.has_th"))

    def cell(i):
        return F.get("r.cells", i)

    return x.select(
        "url", F.regexp_extract(F.col("r.index"), r"(\d+)", 1).try_cast("int").alias("position"),
        F.coalesce(strip_ws(F.col("r.name")), F.lit("")).alias("team"), "grade",
        as_int(cell(0)).alias("played"), as_number(cell(1)).alias("points"), as_number(cell(2)).alias("nrr"),
        as_int(cell(3)).alias("wins"), as_int(cell(4)).alias("losses"), as_int(cell(5)).alias("draws"))


def parse_scores(pages: DataFrame) -> DataFrame:
    """Score text of every innings toggle on every stored match fetch, parsed to runs and wickets text."""
    x = match_pages(pages).select("fetch_id", F.posexplode("toggles").alias("pos", "t"))
    text = _score_text(F.col("t"))
    return x.select("fetch_id", (F.col("pos") + 1).cast("int").alias("toggle_pos"), text.alias("score_text"),
                    score_runs(text).alias("runs"), score_wickets(text).alias("wickets"))


def commentary_bowlers(pages: DataFrame) -> DataFrame:
    """Bowler name of each over block of every stored match fetch."""
    x = match_pages(pages).select("fetch_id", F.posexplode("blocks").alias("pos", "b"))
    return x.select("fetch_id", (F.col("pos") + 1).cast("int").alias("block_pos"),
                    commentary_bowler(F.col("b.summary"), F.col("b.first_message")).alias("bowler"))


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "crawl_pages")


def run_extract_fixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_fixtures(_pages(spark, base_dir))


def run_extract_match_header(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_match_header(_pages(spark, base_dir))


def run_extract_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_scores(_pages(spark, base_dir))


def run_extract_overs(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_overs(_pages(spark, base_dir))


def run_extract_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_batting(_pages(spark, base_dir))


def run_extract_bowling(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_bowling(_pages(spark, base_dir))


def run_extract_leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_leaderboards(_pages(spark, base_dir))


def run_extract_ladder(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract_ladder(_pages(spark, base_dir))


def run_parse_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_scores(_pages(spark, base_dir))


def run_commentary_bowler(spark: SparkSession, base_dir: str) -> DataFrame:
    return commentary_bowlers(_pages(spark, base_dir))
