"""Per-innings study tables: top scores, bowling discipline, phase economy, dismissals.

These feed the notebook-style studies (classifiers, logits and regressions).  All are
aggregates keyed by the match key plus the raw batting (or bowling) label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import dismissal_coarse, over_phase, overs_to_balls, player_name
from stumpline.keys import BAT_INNINGS_KEY, MATCH_KEY, OVERS_INNINGS_KEY
from stumpline.operators import sqlparts as q
from stumpline.operators.cleanse import coerce_numeric, filter_batted
from stumpline.operators.labels import best_innings_labels
from stumpline.sources.tables import read_table
from stumpline.stats.quantiles import exact_quantiles

PHASES = ("powerplay", "middle", "death")
PHASE_COLUMNS = [f"{p}_econ" for p in PHASES]


def top_scores(batting: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest individual scores of each innings (one row each).

    Exact repeated rows count once; only batters who batted and have a score.  The
    ``row_number() <= k`` filter is planned as a group limit, so at most ``k`` rows per
    innings and partition leave each map task.
    """
    b = filter_batted(batting.distinct()).where(F.col("runs").isNotNull())
    w = Window.partitionBy(*BAT_INNINGS_KEY).orderBy(F.desc("runs"))
    return (b.select(*BAT_INNINGS_KEY, "runs", F.row_number().over(w).alias("score_rank"))
            .where(F.col("score_rank") <= k))


def top3_runs(batting: DataFrame) -> DataFrame:
    """Sum of the three highest individual scores per innings (fewer allowed)."""
    return top_scores(batting, 3).groupBy(*BAT_INNINGS_KEY).agg(F.sum("runs").cast("long").alias("top3_runs"))


_TOP3_CTE = f"""
top AS (
  SELECT round, grade, matchup, batting_team, runs FROM (
    SELECT *, row_number() OVER (PARTITION BY round, grade, matchup, batting_team ORDER BY runs DESC) AS rn
    FROM (SELECT DISTINCT * FROM batting) WHERE {q.not_dnb('how_out')} AND runs IS NOT NULL)
  WHERE rn <= 3)"""

TOP3_RUNS_SQL = f"""
WITH {_TOP3_CTE}
SELECT round, grade, matchup, batting_team, CAST(sum(runs) AS BIGINT) AS top3_runs FROM top GROUP BY ALL
"""


def bowling_discipline(bowling: DataFrame) -> DataFrame:
    """Team economy, maiden rate and wide plus no-ball rate per match and bowling label.

    With ``o`` = legal balls / 6 + 0.1: economy = runs / o, maiden rate = maidens / o,
    wide rate = (wides + no-balls) / (balls + 0.1).
    """
    d = coerce_numeric(bowling.distinct()).withColumn("balls", overs_to_balls(F.col("overs")))
    g = d.groupBy(*MATCH_KEY, "bowling_team").agg(
        F.sum("balls").cast("long").alias("balls"), F.sum("runs").alias("r"),
        F.sum("maidens").alias("m"), F.sum("wides").alias("wd"), F.sum("no_balls").alias("nb"))
    o = F.col("balls") / 6.0 + 0.1
    return g.select(*MATCH_KEY, "bowling_team", "balls",
                    (F.col("r") / o).alias("team_economy"),
                    (F.col("m") / o).alias("maiden_rate"),
                    ((F.col("wd") + F.col("nb")) / (F.col("balls") + 0.1)).alias("wide_nb_rate"))


_DISCIPLINE_CTE = f"""
disc AS (
  SELECT round, grade, matchup, bowling_team, CAST(sum(balls) AS BIGINT) AS balls,
         sum(runs) / (sum(balls) / 6.0 + 0.1) AS team_economy,
         sum(maidens) / (sum(balls) / 6.0 + 0.1) AS maiden_rate,
         (sum(wides) + sum(no_balls)) / (sum(balls) + 0.1) AS wide_nb_rate
  FROM (SELECT round, grade, matchup, bowling_team, coalesce(runs, 0) AS runs, coalesce(maidens, 0) AS maidens,
               coalesce(wides, 0) AS wides, coalesce(no_balls, 0) AS no_balls,
               {q.balls('coalesce(overs, 0)')} AS balls
        FROM (SELECT DISTINCT * FROM bowling))
  GROUP BY ALL)"""

BOWLING_DISCIPLINE_SQL = f"WITH {_DISCIPLINE_CTE} SELECT * FROM disc"


def compact_features(scores: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Compact innings features for the study classifiers.

    Best-innings labelled innings, left-joined to their top-three runs and to the
    bowling discipline of the bowling label equal to the innings' batting label;
    incomplete rows are dropped.
    """
    labels = best_innings_labels(scores).select(*BAT_INNINGS_KEY, "win")
    disc = bowling_discipline(bowling).withColumnRenamed("bowling_team", "batting_team")
    out = (labels.join(top3_runs(batting), BAT_INNINGS_KEY, "left")
           .join(disc.drop("balls"), BAT_INNINGS_KEY, "left"))
    cols = ["top3_runs", "team_economy", "maiden_rate", "wide_nb_rate", "win"]
    return out.na.drop(subset=cols).select(*BAT_INNINGS_KEY, *cols)


_BEST_CTE = """
best AS (
  SELECT round, grade, matchup, innings_no, batting_team,
         CASE WHEN row_number() OVER (PARTITION BY round, grade, matchup
              ORDER BY total_runs DESC, innings_no ASC NULLS LAST, batting_team ASC NULLS LAST,
                       opposition ASC NULLS LAST, total_wickets ASC NULLS LAST) = 1 THEN 1 ELSE 0 END AS win
  FROM (SELECT round, grade, matchup, opposition, batting_team, coalesce(total_runs, 0) AS total_runs,
               total_wickets, innings_no FROM (SELECT DISTINCT * FROM scores)))"""

COMPACT_FEATURES_SQL = f"""
WITH {_TOP3_CTE}, t3 AS (SELECT round, grade, matchup, batting_team, CAST(sum(runs) AS BIGINT) AS top3_runs FROM top GROUP BY ALL),
{_DISCIPLINE_CTE}, {_BEST_CTE}
SELECT b.round, b.grade, b.matchup, b.batting_team, t3.top3_runs, disc.team_economy, disc.maiden_rate,
       disc.wide_nb_rate, b.win
FROM best b
LEFT JOIN t3 ON b.round = t3.round AND b.grade = t3.grade AND b.matchup = t3.matchup AND b.batting_team = t3.batting_team
LEFT JOIN disc ON b.round = disc.round AND b.grade = disc.grade AND b.matchup = disc.matchup AND b.batting_team = disc.bowling_team
WHERE t3.top3_runs IS NOT NULL AND disc.team_economy IS NOT NULL AND disc.maiden_rate IS NOT NULL
  AND disc.wide_nb_rate IS NOT NULL AND b.win IS NOT NULL
"""


def phase_economy(overs: DataFrame) -> DataFrame:
    """Mean runs per over in each phase of each innings, with the over-runs label.

    One aggregation gives the three phase means (null where a phase is absent) and
    the innings' over runs; the label is then a ranking within each match.
    """
    d = overs.distinct().withColumn("phase", over_phase(F.col("over_num")))
    g = d.groupBy(*OVERS_INNINGS_KEY).agg(
        *[F.avg(F.when(F.col("phase") == p, F.col("runs"))).alias(f"{p}_econ") for p in PHASES],
        F.sum("runs").alias("_over_runs"))
    w = Window.partitionBy(*MATCH_KEY).orderBy(F.desc_nulls_last("_over_runs"), F.asc("current_batting"))
    return g.select(*OVERS_INNINGS_KEY, *PHASE_COLUMNS,
                    F.when(F.row_number().over(w) == 1, 1).otherwise(0).alias("win"))


_PHASE_CTE = f"""
pe AS (
  SELECT round, grade, matchup, current_batting, powerplay_econ, middle_econ, death_econ,
         CASE WHEN row_number() OVER (PARTITION BY round, grade, matchup
              ORDER BY over_runs DESC NULLS LAST, current_batting ASC) = 1 THEN 1 ELSE 0 END AS win
  FROM (SELECT round, grade, matchup, current_batting,
               avg(CASE WHEN ph = 'powerplay' THEN runs END) AS powerplay_econ,
               avg(CASE WHEN ph = 'middle' THEN runs END) AS middle_econ,
               avg(CASE WHEN ph = 'death' THEN runs END) AS death_econ,
               sum(runs) AS over_runs
        FROM (SELECT *, {q.phase('over_num')} AS ph FROM (SELECT DISTINCT * FROM overs)) GROUP BY ALL))"""

PHASE_ECONOMY_SQL = f"WITH {_PHASE_CTE} SELECT * FROM pe"


def fill_missing(frame: DataFrame, columns=tuple(PHASE_COLUMNS), policy: str = "mean") -> DataFrame:
    """Fill nulls of ``columns`` by ``policy``: ``mean`` (column mean of non-null values
    over all rows), ``zero``, or ``drop`` (remove rows with any null).

    The means are one global aggregate: a single small row reaches the driver and is
    applied as literals, so no data-sized state leaves the executors.
    """
    cols = list(columns)
    if policy == "drop":
        return frame.na.drop(subset=cols)
    if policy == "zero":
        return frame.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in cols else F.col(c)
                              for c in frame.columns])
    if policy != "mean":
        raise ValueError(f"unknown fill policy {policy!r}")
    means = frame.agg(*[F.avg(c).alias(c) for c in cols]).first().asDict()
    return frame.select(*[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c)
                          if c in cols and means[c] is not None else F.col(c) for c in frame.columns])


_FILLED_CTE = f"""{_PHASE_CTE},
filled AS (
  SELECT round, grade, matchup, current_batting,
         coalesce(powerplay_econ, (SELECT avg(powerplay_econ) FROM pe)) AS powerplay_econ,
         coalesce(middle_econ, (SELECT avg(middle_econ) FROM pe)) AS middle_econ,
         coalesce(death_econ, (SELECT avg(death_econ) FROM pe)) AS death_econ, win
  FROM pe)"""

FILL_MISSING_SQL = f"WITH {_FILLED_CTE} SELECT * FROM filled"


def phase_distribution(overs: DataFrame) -> DataFrame:
    """Distribution of phase economy by phase and outcome (mean-filled values).

    Count, mean, minimum, quartiles (linear interpolation between order statistics)
    and maximum per (phase, win).
    """
    filled = fill_missing(phase_economy(overs), policy="mean")
    long = filled.unpivot(
        ["round", "grade", "matchup", "current_batting", "win"], PHASE_COLUMNS, "phase_col", "value"
    ).withColumn("phase", F.regexp_replace("phase_col", "_econ$", ""))
    agg = long.groupBy("phase", "win").agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                                            F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, ["phase", "win"], "value", (0.25, 0.5, 0.75)).drop("n")
    return agg.join(qs, ["phase", "win"], "left").select(
        "phase", "win", "n", "mean", "min", F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"), "max")


PHASE_DISTRIBUTION_SQL = f"""
WITH {_FILLED_CTE},
long AS (
  SELECT 'powerplay' AS phase, win, powerplay_econ AS v FROM filled
  UNION ALL SELECT 'middle', win, middle_econ FROM filled
  UNION ALL SELECT 'death', win, death_econ FROM filled)
SELECT phase, win, count(v) AS n, avg(v) AS mean, min(v) AS min, quantile_cont(v, 0.25) AS q1,
       quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY phase, win
"""


def dismissal_mix(batting: DataFrame) -> DataFrame:
    """Counts of coarse dismissal classes per innings and shares of outs.

    Outs are caught + bowled/lbw + run out + other; each share divides by outs + 0.1.
    """
    d = batting.distinct().withColumn("cls", dismissal_coarse(F.col("how_out")))
    classes = ["caught", "bowled_lbw", "run_out", "other", "not_out"]
    g = d.groupBy(*BAT_INNINGS_KEY).agg(*[F.count_if(F.col("cls") == c).cast("long").alias(c) for c in classes])
    outs = F.col("caught") + F.col("bowled_lbw") + F.col("run_out") + F.col("other")
    return g.select(*BAT_INNINGS_KEY, *classes,
                    *[(F.col(c) / (outs + 0.1)).alias(f"prop_{c}") for c in ("caught", "bowled_lbw", "run_out")])


_MIX_CTE = f"""
mix AS (
  SELECT *, caught / (caught + bowled_lbw + run_out + other + 0.1) AS prop_caught,
         bowled_lbw / (caught + bowled_lbw + run_out + other + 0.1) AS prop_bowled_lbw,
         run_out / (caught + bowled_lbw + run_out + other + 0.1) AS prop_run_out
  FROM (SELECT round, grade, matchup, batting_team,
               CAST(count_if(c = 'caught') AS BIGINT) AS caught, CAST(count_if(c = 'bowled_lbw') AS BIGINT) AS bowled_lbw,
               CAST(count_if(c = 'run_out') AS BIGINT) AS run_out, CAST(count_if(c = 'other') AS BIGINT) AS other,
               CAST(count_if(c = 'not_out') AS BIGINT) AS not_out
        FROM (SELECT *, {q.coarse('how_out')} AS c FROM (SELECT DISTINCT * FROM batting)) GROUP BY ALL))"""

DISMISSAL_MIX_SQL = f"WITH {_MIX_CTE} SELECT * FROM mix"


def dismissal_vs_total(scores: DataFrame, batting: DataFrame) -> DataFrame:
    """Innings totals beside their dismissal shares (inner join on the innings key)."""
    s = scores.distinct().where(F.col("total_runs").isNotNull()).select(*BAT_INNINGS_KEY, "total_runs")
    mix = dismissal_mix(batting).select(*BAT_INNINGS_KEY, "prop_caught", "prop_bowled_lbw", "prop_run_out")
    return s.join(mix, BAT_INNINGS_KEY, "inner").select(
        *BAT_INNINGS_KEY, "total_runs", "prop_caught", "prop_bowled_lbw", "prop_run_out")


DISMISSAL_VS_TOTAL_SQL = f"""
WITH {_MIX_CTE}
SELECT s.round, s.grade, s.matchup, s.batting_team, s.total_runs, mix.prop_caught, mix.prop_bowled_lbw, mix.prop_run_out
FROM (SELECT DISTINCT * FROM scores) s JOIN mix
  ON s.round = mix.round AND s.grade = mix.grade AND s.matchup = mix.matchup AND s.batting_team = mix.batting_team
WHERE s.total_runs IS NOT NULL
"""


def top3_consistency(batting: DataFrame, scores: DataFrame) -> DataFrame:
    """Mean and sample deviation of each innings' three best scores, with the best-innings label.

    Only innings with three scores; inner-joined to the best-innings labels on the
    innings key.
    """
    stats = (top_scores(batting, 3).groupBy(*BAT_INNINGS_KEY)
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("runs").alias("top3_mean"),
                  F.stddev_samp("runs").alias("top3_std"))
             .where(F.col("_n") == 3).drop("_n"))
    labels = best_innings_labels(scores).select(*BAT_INNINGS_KEY, "win")
    return stats.join(labels, BAT_INNINGS_KEY, "inner").select(*BAT_INNINGS_KEY, "top3_mean", "top3_std", "win")


TOP3_CONSISTENCY_SQL = f"""
WITH {_TOP3_CTE}, {_BEST_CTE},
st AS (SELECT round, grade, matchup, batting_team, avg(runs) AS top3_mean, stddev_samp(runs) AS top3_std
       FROM top GROUP BY ALL HAVING count(*) = 3)
SELECT st.round, st.grade, st.matchup, st.batting_team, st.top3_mean, st.top3_std, best.win
FROM st JOIN best ON st.round = best.round AND st.grade = best.grade AND st.matchup = best.matchup
  AND st.batting_team = best.batting_team
"""


def run_top3_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return top3_runs(read_table(spark, base_dir, "batting"))


def run_bowling_discipline(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling_discipline(read_table(spark, base_dir, "bowling"))


def run_compact_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return compact_features(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "batting"),
                            read_table(spark, base_dir, "bowling"))


def run_phase_economy(spark: SparkSession, base_dir: str) -> DataFrame:
    return phase_economy(read_table(spark, base_dir, "overs"))


def run_fill_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return fill_missing(phase_economy(read_table(spark, base_dir, "overs")), policy="mean")


def run_phase_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return phase_distribution(read_table(spark, base_dir, "overs"))


def run_dismissal_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissal_mix(read_table(spark, base_dir, "batting"))


def run_dismissal_vs_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissal_vs_total(read_table(spark, base_dir, "scores"), read_table(spark, base_dir, "batting"))


def run_top3_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return top3_consistency(read_table(spark, base_dir, "batting"), read_table(spark, base_dir, "scores"))


def bowler_phase_economy(overs: DataFrame) -> DataFrame:
    """Per grade, bowler name (as the over feed writes it) and phase: overs bowled, runs and economy.

    Exact repeated over rows count once; blocks with no bowler name and unnumbered blocks
    (over -1) are left out.  Names are the feed's (full or abbreviated), not player keys.
    """
    d = (overs.distinct().select("grade", player_name(F.col("bowler_for_row")).alias("bowler"), "over_num", "runs",
                                 "wickets")
         .where((F.col("bowler") != "") & (F.col("over_num") != -1)))
    g = d.groupBy("grade", "bowler", over_phase(F.col("over_num")).alias("phase")).agg(
        F.count(F.lit(1)).alias("overs"), F.sum("runs").cast("long").alias("runs"),
        F.sum("wickets").cast("long").alias("wickets"))
    return g.withColumn("economy", F.col("runs") / F.col("overs"))


BOWLER_PHASE_ECONOMY_SQL = f"""
SELECT grade, bowler, phase, count(*) AS overs, CAST(sum(runs) AS BIGINT) AS runs,
       CAST(sum(wickets) AS BIGINT) AS wickets, sum(runs) / count(*) AS economy
FROM (SELECT grade, {q.name('bowler_for_row')} AS bowler, {q.phase('over_num')} AS phase, runs, wickets, over_num
      FROM (SELECT DISTINCT * FROM overs))
WHERE bowler <> '' AND over_num <> -1
GROUP BY grade, bowler, phase
"""


def run_bowler_phase_economy(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowler_phase_economy(read_table(spark, base_dir, "overs"))
