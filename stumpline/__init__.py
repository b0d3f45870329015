"""stumpline: club-cricket scorecard and ball-by-ball analytics on Apache Spark.

The package turns stored match pages and scorecard tables into clean DataFrames,
loads new matches incrementally, derives innings progress, partnerships, team
features and player profiles, and fits win-prediction, regression, mixed-effects
and player-similarity models.  Every public function takes and returns Spark
DataFrames (or small result tables) so the work is planned by Catalyst and runs
distributed; nothing data-sized is collected to the driver.
"""

from stumpline.keys import MATCH_KEY, TEAM_KEY

__all__ = ["MATCH_KEY", "TEAM_KEY"]
