"""Key column lists shared by the operators.

A match has no id of its own, so a match is identified by its round, grade and
matchup text.  An innings adds the raw batting label (``1st MEL``); a team adds the
normalised club code (``MEL``).
"""

MATCH_KEY = ["round", "grade", "matchup"]
TEAM_KEY = MATCH_KEY + ["team"]
BAT_INNINGS_KEY = MATCH_KEY + ["batting_team"]
OVERS_INNINGS_KEY = MATCH_KEY + ["current_batting"]
BALL_INNINGS_KEY = MATCH_KEY + ["batting_team", "innings_no"]
