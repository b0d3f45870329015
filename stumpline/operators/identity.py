"""Who a name stands for: full names behind the abbreviated ones of the over feed and the dismissal texts.

Names are matched within a club's roster, which holds everyone on its scorecards. An abbreviated
name (``J Hale``) and the full ones that it may stand for share the first letter and everything
after the first space, so the roster is reduced to one row for each such pair before it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import dismissal_fine, normalize_team, player_name
from stumpline.operators import sqlparts as q
from stumpline.session import run_folder
from stumpline.sources.tables import read_table


def other_team(matchup: str, batting_team: str) -> Column:
    """The first team of ``A vs B`` that isn't the batting one; null if there is none."""
    own = normalize_team(batting_team)
    teams = F.transform(F.split(matchup, " vs ", 3), normalize_team)
    return F.try_element_at(F.filter(F.slice(teams, 1, 2), lambda t: (t != own) & (t != "")), F.lit(1))


def _parts(name: Column) -> tuple[Column, Column]:
    """The first word of a cleaned name, and everything after the first space."""
    first = F.substring_index(name, " ", 1)
    return first, F.substr(name, F.length(first) + 2)


def abbreviations(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """For each team, initial and rest of a name: how many full names have them (``n_full``), and the first."""
    rows = batting.select("batting_team", "batsman_name").unionByName(
        bowling.select(F.col("bowling_team").alias("batting_team"), F.col("bowler_name").alias("batsman_name")))
    roster = rows.distinct().select(normalize_team("batting_team").alias("roster_team"), player_name("batsman_name").alias("roster_name")).distinct()
    first, rest = _parts(F.col("roster_name"))
    return (roster.filter(F.length(first) > 1)
            .groupBy("roster_team", F.left("roster_name", F.lit(1)).alias("initial"), rest.alias("rest"))
            .agg(F.count(F.lit(1)).alias("n_full"), F.min("roster_name").alias("roster_name")))


def resolve(rows: DataFrame, name: str, team: str, known: DataFrame) -> DataFrame:
    """Add ``status`` and ``full_name`` for the cleaned ``name`` of a player of ``team``.

    ``blank``: no name. ``full``: the first word is no single letter. Otherwise the name is
    abbreviated and ``resolved``, ``ambiguous`` or ``unknown``, as one, several or no roster
    names fit. Only full and resolved names have a ``full_name``.
    """
    own = F.coalesce(F.col(name), F.lit(""))
    first, rest = _parts(own)
    found = rows.join(known, (F.col(team) == F.col("roster_team")) & (F.length(first) == 1) & (own.substr(1, 1) == F.col("initial"))
                      & (rest == F.col("rest")), "left")
    status = (F.when(own == "", "blank").when(F.length(first) > 1, "full").when(F.col("n_full") == 1, "resolved")
              .when(F.col("n_full") > 1, "ambiguous").otherwise("unknown"))
    return (found.withColumn("status", status)
            .withColumn("full_name", F.when(F.col("status") == "full", own).when(F.col("status") == "resolved", F.col("roster_name")))
            .drop(*known.columns))


def bowler_identity(overs: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Each distinct over with its bowler's team, and the full name if the scorecards tell it."""
    rows = overs.distinct().withColumns({"bowling_team": other_team("matchup", "current_batting"), "bowler": player_name("bowler_for_row")})
    return resolve(rows, "bowler", "bowling_team", abbreviations(batting, bowling)).select(
        "round", "grade", "matchup", "current_batting", "innings_no", "over_num", "bowler_for_row", "bowling_team", "status", "full_name")


def fielder(how_out: str) -> Column:
    """The name that a dismissal text credits with a catch, stumping or run-out; blank without one."""
    text = F.col(how_out)
    caught = F.regexp_extract(text, r"(?is)^\s*(?:c|st):(.*?)(?:\sb:.*)?$", 1)
    own_bowling = F.regexp_extract(text, r"(?is)c&b:(.*)$", 1)
    run_out = F.regexp_extract(text, r"(?s)\(([^)]*)\)", 1)
    kind = dismissal_fine(text)
    return player_name(F.when(kind == "run_out", run_out).when(kind == "stumped", caught)
                       .when(kind == "caught", F.when(text.rlike(r"(?i)c&b:"), own_bowling).otherwise(caught)).otherwise(""))


def fielding_records(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs of every player, by full name where the roster tells it."""
    rows = batting.distinct().select(other_team("matchup", "batting_team").alias("team"), fielder("how_out").alias("written"),
                                     dismissal_fine(F.col("how_out")).alias("kind"))
    credits = (rows.filter("team is not null and written != ''").groupBy("team", "written")
               .agg(*[F.count_if(F.col("kind") == k).alias(c) for k, c in
                      (("caught", "catches"), ("stumped", "stumpings"), ("run_out", "run_outs"))]))
    named = resolve(credits, "written", "team", abbreviations(batting, bowling))
    status = F.when(F.col("full_name").isNotNull(), "full").otherwise(F.col("status"))
    sums = [F.sum(c).alias(c) for c in ("catches", "stumpings", "run_outs")]
    return (named.groupBy("team", F.coalesce("full_name", "written").alias("player"), status.alias("name_status")).agg(*sums)
            .withColumn("dismissals", F.col("catches") + F.col("stumpings") + F.col("run_outs")))


def _other_team_sql(matchup: str, batting: str) -> str:
    teams = f"list_transform(str_split({matchup}, ' vs ')[1:2], lambda t: {q.team('t')})"
    return f"list_filter({teams}, lambda t: t <> {q.team(batting)} AND t <> '')[1]"


_ROSTER_CTE = f"""
r AS (SELECT DISTINCT {q.team('t')} AS team, {q.name('p')} AS player
      FROM (SELECT batting_team AS t, batsman_name AS p FROM batting UNION ALL SELECT bowling_team, bowler_name FROM bowling)),
f AS (SELECT * FROM r WHERE length(str_split(player, ' ')[1]) > 1)"""


def _resolved_sql(rows: str, name: str) -> str:
    """Status and full name by comparing a name with the whole roster of its team."""
    fits = (f"(SELECT {{}} FROM f WHERE f.team = {rows}.team AND left(player, 1) = left({name}, 1) "
            f"AND array_to_string(str_split(player, ' ')[2:], ' ') = array_to_string(str_split({name}, ' ')[2:], ' '))")
    return f"""CASE WHEN coalesce({name}, '') = '' THEN 'blank' WHEN length(str_split({name}, ' ')[1]) > 1 THEN 'full'
     WHEN {fits.format('count(*)')} = 1 THEN 'resolved' WHEN {fits.format('count(*)')} > 1 THEN 'ambiguous' ELSE 'unknown' END AS status,
CASE WHEN length(str_split({name}, ' ')[1]) > 1 THEN {name} WHEN {fits.format('count(*)')} = 1 AND {name} <> '' THEN {fits.format('min(player)')} END AS full_name"""


BOWLER_IDENTITY_SQL = f"""WITH {_ROSTER_CTE},
o AS (SELECT *, {_other_team_sql('matchup', 'current_batting')} AS team, {q.name('bowler_for_row')} AS bowler FROM (SELECT DISTINCT * FROM overs))
SELECT round, grade, matchup, current_batting, innings_no, over_num, bowler_for_row, team AS bowling_team,
{_resolved_sql('o', 'o.bowler')} FROM o
"""

FIELDING_RECORDS_SQL = f"""WITH {_ROSTER_CTE},
b AS (SELECT {_other_team_sql('matchup', 'batting_team')} AS team, {q.fine('how_out')} AS kind, how_out FROM (SELECT DISTINCT * FROM batting)),
w AS (SELECT *, {q.name("""CASE WHEN kind = 'run_out' THEN regexp_extract(how_out, '\\(([^)]*)\\)', 1)
       WHEN kind = 'caught' AND contains(lower(how_out), 'c&b:') THEN substr(how_out, instr(lower(how_out), 'c&b:') + 4)
       WHEN kind IN ('caught', 'stumped') THEN regexp_replace(substr(how_out, instr(how_out, ':') + 1), '\\s[bB]:.*$', '', 's') ELSE '' END""")} AS written FROM b),
n AS (SELECT *, {_resolved_sql('w', 'w.written')} FROM w WHERE team IS NOT NULL AND written <> '')
SELECT team, coalesce(full_name, written) AS player, CASE WHEN full_name IS NULL THEN status ELSE 'full' END AS name_status,
       count(*) FILTER (kind = 'caught') AS catches, count(*) FILTER (kind = 'stumped') AS stumpings,
       count(*) FILTER (kind = 'run_out') AS run_outs, count(*) AS dismissals
FROM n GROUP BY ALL
"""


def run_bowler_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the bowler of every over, and write the table beside the number of overs per status."""
    folder = run_folder(spark, "bowler-identity")
    found = bowler_identity(*(read_table(spark, base_dir, t) for t in ("overs", "batting", "bowling")))
    found.write.parquet(f"{folder}/overs")
    named = spark.read.parquet(f"{folder}/overs")
    named.groupBy("status").count().write.parquet(f"{folder}/report")
    return named


def run_fielding_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return fielding_records(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "bowling"))
