"""Player-level tables: career profiles, leaderboard selections and searches.

Player names are not keys across tables (leaderboards write ``Surname, First``,
scorecards full names), so every table here stays within its own source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import coalesce_zero, grade_code, grade_num, overs_to_balls, player_name
from stumpline.operators import sqlparts as q
from stumpline.operators.cleanse import coerce_numeric, filter_batted, spell_table
from stumpline.sources.tables import read_table

BATTER_METRICS = ["avg_runs", "boundary_rate", "balls_per_dismissal", "six_rate"]
BOWLER_METRICS = ["avg_economy", "wicket_rate", "maiden_rate", "wide_rate"]


def batter_profiles(batting: DataFrame, min_innings: int = 3) -> DataFrame:
    """Career profile per batter and grade with at least ``min_innings`` innings.

    Average runs, boundary rate (boundary runs per run), balls per dismissal and sixes
    per innings; a batter is out unless the dismissal text says ``not out`` (an
    unknown dismissal counts as out).
    """
    b = filter_batted(batting.distinct())
    h = F.lower(F.col("how_out"))
    out = (h.isNull() | ~h.contains("not out")).cast("int")
    g = (b.select(player_name(F.col("batsman_name")).alias("player"), "grade",
                  *[coalesce_zero(c).alias(c) for c in ("runs", "balls", "fours", "sixes")], out.alias("out"))
         .groupBy("player", "grade")
         .agg(F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("avg_runs"), F.sum("runs").alias("r"),
              F.sum("fours").alias("f"), F.sum("sixes").alias("s"), F.sum("balls").alias("b"),
              F.sum("out").alias("o")))
    return (g.where(F.col("innings") >= min_innings)
            .select("player", "grade", "innings", "avg_runs",
                    ((F.col("f") * 4 + F.col("s") * 6) / (F.col("r") + 0.1)).alias("boundary_rate"),
                    (F.col("b") / (F.col("o") + 0.1)).alias("balls_per_dismissal"),
                    (F.col("s") / F.col("innings")).alias("six_rate")))


_BATTER_CTE = f"""
bp AS (
  SELECT player, grade, innings, avg_runs, (f * 4 + s * 6) / (r + 0.1) AS boundary_rate,
         b / (o + 0.1) AS balls_per_dismissal, s / innings AS six_rate
  FROM (SELECT player, grade, count(*) AS innings, avg(runs) AS avg_runs, sum(runs) AS r, sum(fours) AS f,
               sum(sixes) AS s, sum(balls) AS b, sum(out) AS o
        FROM (SELECT {q.name('batsman_name')} AS player, grade, coalesce(runs, 0) AS runs, coalesce(balls, 0) AS balls,
                     coalesce(fours, 0) AS fours, coalesce(sixes, 0) AS sixes,
                     CASE WHEN how_out IS NULL OR NOT contains(lower(how_out), 'not out') THEN 1 ELSE 0 END AS out
              FROM (SELECT DISTINCT * FROM batting) WHERE {q.not_dnb('how_out')})
        GROUP BY player, grade)
  WHERE innings >= 3)"""

BATTER_PROFILES_SQL = f"WITH {_BATTER_CTE} SELECT * FROM bp"


def bowler_profiles(bowling: DataFrame, min_spells: int = 3) -> DataFrame:
    """Career profile per bowler and grade with at least ``min_spells`` spells.

    With ``o`` = legal balls / 6 + 0.1: economy, wicket, maiden and wide rates are the
    totals divided by ``o``.
    """
    d = coerce_numeric(bowling.distinct())
    g = (d.select(player_name(F.col("bowler_name")).alias("player"), "grade", "runs", "wickets", "maidens", "wides",
                  overs_to_balls(F.col("overs")).alias("balls"))
         .groupBy("player", "grade")
         .agg(F.count(F.lit(1)).alias("spells"), F.sum("runs").alias("r"), F.sum("wickets").alias("w"),
              F.sum("maidens").alias("m"), F.sum("wides").alias("wd"), F.sum("balls").alias("b")))
    o = F.col("b") / 6.0 + 0.1
    return (g.where(F.col("spells") >= min_spells)
            .select("player", "grade", "spells", (F.col("r") / o).alias("avg_economy"),
                    (F.col("w") / o).alias("wicket_rate"), (F.col("m") / o).alias("maiden_rate"),
                    (F.col("wd") / o).alias("wide_rate")))


BOWLER_PROFILES_SQL = f"""
SELECT player, grade, spells, r / (b / 6.0 + 0.1) AS avg_economy, w / (b / 6.0 + 0.1) AS wicket_rate,
       m / (b / 6.0 + 0.1) AS maiden_rate, wd / (b / 6.0 + 0.1) AS wide_rate
FROM (SELECT player, grade, count(*) AS spells, sum(runs) AS r, sum(wickets) AS w, sum(maidens) AS m,
             sum(wides) AS wd, sum(balls) AS b
      FROM (SELECT {q.name('bowler_name')} AS player, grade, coalesce(runs, 0) AS runs, coalesce(wickets, 0) AS wickets,
                   coalesce(maidens, 0) AS maidens, coalesce(wides, 0) AS wides, {q.balls('coalesce(overs, 0)')} AS balls
            FROM (SELECT DISTINCT * FROM bowling))
      GROUP BY player, grade)
WHERE spells >= 3
"""


def leaderboards(batting_champions: DataFrame, bowling_champions: DataFrame) -> DataFrame:
    """Both season leaderboards in one table with ``board`` and ``stat`` (runs or wickets)."""
    cols = ["rank", "player", "club", "grade"]
    return (batting_champions.select(F.lit("batting").alias("board"), *cols, F.col("runs").alias("stat"), "avg")
            .unionByName(bowling_champions.select(F.lit("bowling").alias("board"), *cols,
                                                  F.col("wkts").alias("stat"), "avg")))


def multi_grade_players(batting_champions: DataFrame, bowling_champions: DataFrame) -> DataFrame:
    """Leaderboard rows of players listed in at least two grades (per board).

    Grades are counted per exact player text over all rows, before rows with a null
    average or a blank grade are dropped; exact repeats appear once.
    """
    boards = leaderboards(batting_champions, bowling_champions)
    multi = (boards.groupBy("board", "player").agg(F.count_distinct("grade").alias("_grades"))
             .where(F.col("_grades") >= 2).select("board", "player"))
    code = grade_code(F.col("grade"))
    return (boards.where(F.col("avg").isNotNull() & (F.regexp_replace("grade", r"\s", "") != ""))
            .join(multi, ["board", "player"], "left_semi")
            .select("board", "player", "grade", grade_num(code, "studies").alias("grade_num"), "avg")
            .distinct())


_BOARDS_CTE = """
boards AS (
  SELECT 'batting' AS board, rank, player, club, grade, runs AS stat, avg FROM batting_champions
  UNION ALL SELECT 'bowling', rank, player, club, grade, wkts, avg FROM bowling_champions)"""

MULTI_GRADE_PLAYERS_SQL = f"""
WITH {_BOARDS_CTE},
multi AS (SELECT board, player FROM boards GROUP BY board, player HAVING count(DISTINCT grade) >= 2)
SELECT DISTINCT b.board, b.player, b.grade, {q.grade_num(q.grade_code('b.grade'), 'NULL')} AS grade_num, b.avg
FROM boards b JOIN multi m ON b.board = m.board AND b.player = m.player
WHERE b.avg IS NOT NULL AND regexp_replace(b.grade, '\\s', '', 'g') <> ''
"""


def busiest_bowlers(bowling: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` bowlers with the most spells (spells of at least one over).

    Ties are broken by name in code-point order.  The ordering with a limit is a
    distributed top-k: each task keeps its best ``top`` rows before the final merge.
    """
    counts = spell_table(bowling).groupBy("bowler_name").agg(F.count(F.lit(1)).alias("spells"))
    best = counts.orderBy(F.desc("spells"), F.asc("bowler_name")).limit(top)
    w = Window.orderBy(F.desc("spells"), F.asc("bowler_name"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "bowler_name", "spells")


BUSIEST_BOWLERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spells DESC, bowler_name ASC) AS INTEGER) AS rank, bowler_name, spells
FROM (SELECT bowler_name, count(*) AS spells
      FROM (SELECT {q.strip('bowler_name')} AS bowler_name, CAST(coalesce(overs, 0) AS DOUBLE) AS overs
            FROM (SELECT DISTINCT * FROM bowling))
      WHERE {q.balls('overs')} > 0 AND overs >= 1 GROUP BY bowler_name)
ORDER BY spells DESC, bowler_name ASC LIMIT 20
"""

# Name pattern used by the registered search: surnames containing "vale" or a name with
# the Scandinavian letter "ø" (non-ASCII letters only match themselves).
DEFAULT_SEARCH_PATTERN = "vale|ø"


def player_search(batting_champions: DataFrame, bowling_champions: DataFrame,
                  pattern: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Leaderboard rows of either board whose player name matches ``pattern`` (case-sensitive)."""
    return leaderboards(batting_champions, bowling_champions).where(F.col("player").rlike(pattern))


PLAYER_SEARCH_SQL = f"""
WITH {_BOARDS_CTE}
SELECT * FROM boards WHERE regexp_matches(player, '{DEFAULT_SEARCH_PATTERN}')
"""


def standardize(frame: DataFrame, columns, prefix: str = "z_") -> DataFrame:
    """Z-scores of ``columns`` with the population standard deviation (1 when it is 0).

    Means and deviations are one global aggregate; the single result row is applied
    as literals.
    """
    cols = list(columns)
    stats = frame.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first().asDict()
    keep = [c for c in frame.columns if c not in cols]
    out = []
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        s = 1.0 if not s else s
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{prefix}{c}"))
    return frame.select(*keep, *out)


def batter_zscores(batting: DataFrame) -> DataFrame:
    """Batter profile metrics as population z-scores, one row per (player, grade)."""
    return standardize(batter_profiles(batting).select("player", "grade", *BATTER_METRICS), BATTER_METRICS)


_Z_SELECT = """
SELECT player, grade,
       (avg_runs - (SELECT avg(avg_runs) FROM bp)) / coalesce(nullif((SELECT stddev_pop(avg_runs) FROM bp), 0), 1) AS z_avg_runs,
       (boundary_rate - (SELECT avg(boundary_rate) FROM bp)) / coalesce(nullif((SELECT stddev_pop(boundary_rate) FROM bp), 0), 1) AS z_boundary_rate,
       (balls_per_dismissal - (SELECT avg(balls_per_dismissal) FROM bp)) / coalesce(nullif((SELECT stddev_pop(balls_per_dismissal) FROM bp), 0), 1) AS z_balls_per_dismissal,
       (six_rate - (SELECT avg(six_rate) FROM bp)) / coalesce(nullif((SELECT stddev_pop(six_rate) FROM bp), 0), 1) AS z_six_rate
FROM bp"""

STANDARDIZE_SQL = f"WITH {_BATTER_CTE} {_Z_SELECT}"


def similar_players(zscores: DataFrame, player: str, grade: str, k: int = 5, key=("player", "grade")) -> DataFrame:
    """The ``k`` profiles nearest to (``player``, ``grade``) by cosine distance on z-scores.

    The query's vector is one row fetched by key; every other profile's distance is a
    native expression, and the ``k`` smallest are a distributed top-k (ties by key).
    A zero vector is at distance 1 from everything.  No rows if the query is absent.
    """
    zcols = [c for c in zscores.columns if c not in key]
    spark = zscores.sparkSession
    cond = (F.col(key[0]) == player) & (F.col(key[1]) == grade)
    query = zscores.where(cond).select(*zcols).limit(1).collect()
    if not query:
        return spark.createDataFrame([], "rank int, player string, grade string, distance double")
    qv = [float(v) for v in query[0]]
    qnorm = sum(v * v for v in qv) ** 0.5
    dot = sum((F.col(c) * F.lit(v) for c, v in zip(zcols, qv)), F.lit(0.0))
    norm = F.sqrt(sum((F.col(c) * F.col(c) for c in zcols), F.lit(0.0)))
    dist = F.when((norm == 0) | F.lit(qnorm == 0), F.lit(1.0)).otherwise(1 - dot / (norm * F.lit(qnorm)))
    best = (zscores.where(~cond).select(*key, dist.alias("distance"))
            .orderBy("distance", *key).limit(k))
    w = Window.orderBy("distance", *key)
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *key, "distance")


def default_query_player(batting: DataFrame) -> tuple[str, str] | None:
    """The batter profile with the most innings (ties by player and grade): the registered query."""
    row = (batter_profiles(batting).orderBy(F.desc("innings"), "player", "grade").select("player", "grade")
           .limit(1).collect())
    return (row[0].player, row[0].grade) if row else None


SIMILAR_PLAYERS_SQL = f"""
WITH {_BATTER_CTE},
z AS ({_Z_SELECT}),
qp AS (SELECT player, grade FROM bp ORDER BY innings DESC, player, grade LIMIT 1),
qz AS (SELECT z.* FROM z JOIN qp USING (player, grade)),
d AS (SELECT z.player, z.grade,
             CASE WHEN sqrt(z.z_avg_runs^2 + z.z_boundary_rate^2 + z.z_balls_per_dismissal^2 + z.z_six_rate^2) = 0
                    OR sqrt(qz.z_avg_runs^2 + qz.z_boundary_rate^2 + qz.z_balls_per_dismissal^2 + qz.z_six_rate^2) = 0
                  THEN 1.0
                  ELSE 1 - (z.z_avg_runs * qz.z_avg_runs + z.z_boundary_rate * qz.z_boundary_rate
                            + z.z_balls_per_dismissal * qz.z_balls_per_dismissal + z.z_six_rate * qz.z_six_rate)
                           / (sqrt(z.z_avg_runs^2 + z.z_boundary_rate^2 + z.z_balls_per_dismissal^2 + z.z_six_rate^2)
                              * sqrt(qz.z_avg_runs^2 + qz.z_boundary_rate^2 + qz.z_balls_per_dismissal^2 + qz.z_six_rate^2)) END AS distance
      FROM z, qz WHERE NOT (z.player = qz.player AND z.grade = qz.grade))
SELECT CAST(row_number() OVER (ORDER BY distance, player, grade) AS INTEGER) AS rank, player, grade, distance
FROM d ORDER BY distance, player, grade LIMIT 5
"""


def run_batter_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return batter_profiles(read_table(spark, base_dir, "batting"))


def run_bowler_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowler_profiles(read_table(spark, base_dir, "bowling"))


def run_multi_grade_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_grade_players(read_table(spark, base_dir, "batting_champions"),
                               read_table(spark, base_dir, "bowling_champions"))


def run_busiest_bowlers(spark: SparkSession, base_dir: str) -> DataFrame:
    return busiest_bowlers(read_table(spark, base_dir, "bowling"))


def run_player_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return player_search(read_table(spark, base_dir, "batting_champions"),
                         read_table(spark, base_dir, "bowling_champions"))


def run_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    return batter_zscores(read_table(spark, base_dir, "batting"))


def run_similar_players(spark: SparkSession, base_dir: str) -> DataFrame:
    batting = read_table(spark, base_dir, "batting")
    choice = default_query_player(batting)
    if choice is None:
        return spark.createDataFrame([], "rank int, player string, grade string, distance double")
    return similar_players(batter_zscores(batting), *choice)


def similar_bowlers(bowling: DataFrame, player: str | None = None, grade: str | None = None, k: int = 5) -> DataFrame:
    """The ``k`` bowler profiles nearest to a chosen one, by default that with the most spells."""
    profiles = bowler_profiles(bowling)
    if player is None:
        busiest = profiles.orderBy(F.desc("spells"), "player", "grade").select("player", "grade").first()
        player, grade = busiest or ("", "")
    zscores = standardize(profiles.select("player", "grade", *BOWLER_METRICS), BOWLER_METRICS)
    return similar_players(zscores, player, grade, k).select(
        F.lit(player).alias("for_player"), F.lit(grade).alias("for_grade"), "rank", "player", "grade", "distance")


def run_similar_bowlers(spark: SparkSession, base_dir: str) -> DataFrame:
    return similar_bowlers(read_table(spark, base_dir, "bowling"))
