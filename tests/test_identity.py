"""Names behind abbreviations. All names are made up."""

from __future__ import annotations

from stumpline.operators.identity import bowler_identity, fielding_records
from stumpline.sources.tables import schema


def rows_of(spark, table, rows):
    names = schema(table).names
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema(table))


def test_names(spark):
    batting = rows_of(spark, "batting", [
        {"matchup": "1st KYE vs 1st CAS", "batting_team": t, "batsman_name": n, "how_out": h, "innings_no": i} for i, (t, n, h) in enumerate([
            ("1st KYE", " Dana  Moss ", "c: J Hale b: X Y"), ("KYE", "Jo Hale", "C&B: J Hale"), ("CAS", "Jude Hale", "st: D Moss b: J b: Low"),
            ("CAS", "D Moss", "run out (D Moss)"), ("CAS", "Zoë Le Lac", "c: Z Le Lac"), ("CAS", "A", None), ("CAS", "B", "c: b: Q"),
            ("CAS", "C", "b: D Moss"), ("CAS", "E", "run out")])])
    bowling = rows_of(spark, "bowling", [{"bowling_team": "KYE", "bowler_name": "Jill Hale"}, {"bowling_team": "CAS", "bowler_name": "Jude Hale"}])
    overs = rows_of(spark, "overs", [{"matchup": "1st KYE vs 1st CAS", "current_batting": t, "bowler_for_row": n} for t, n in [
        ("2nd CAS", "D  Moss"), ("2nd CAS", "J Hale"), ("1st KYE", "J Hale"), ("KYE", " "), ("KYE", None), ("KYE", "Z Lac"), ("KYE", "Z Le Lac"),
        ("KYE", "Q Hale Jr"), ("KYE", "Pat New"), ("KYE", "Pat New")]])
    found = {(r.bowling_team, r.bowler_for_row): (r.status, r.full_name) for r in bowler_identity(overs, batting, bowling).collect()}
    assert found == {("KYE", "D  Moss"): ("resolved", "Dana Moss"), ("KYE", "J Hale"): ("ambiguous", None), ("CAS", "J Hale"): ("resolved", "Jude Hale"),
                     ("CAS", " "): ("blank", None), ("CAS", None): ("blank", None), ("CAS", "Z Lac"): ("unknown", None),
                     ("CAS", "Z Le Lac"): ("resolved", "Zoë Le Lac"), ("CAS", "Q Hale Jr"): ("unknown", None), ("CAS", "Pat New"): ("full", "Pat New")}
    credits = {(r.team, r.player): tuple(r)[2:] for r in fielding_records(batting, bowling).collect()}
    assert credits == {("CAS", "Jude Hale"): ("full", 2, 0, 0, 2), ("KYE", "Dana Moss"): ("full", 0, 1, 1, 2),
                       ("KYE", "Z Le Lac"): ("unknown", 1, 0, 0, 1)}
