"""The players and their scores are made up."""

from __future__ import annotations

import pytest

from stumpline.plans.history import all_seasons, career_batting


def test_careers_by_hand(spark):
    columns = "batting_team string, batsman_name string, runs int, how_out string"
    past = spark.createDataFrame(
        [(1, 2024, "1st KYE", " Zoë  Hale", 30, "b: X"), (2, 2024, "1st KYE", " Zoë  Hale", 30, "b: X"), (1, 2024, "KYE", "Zoë Hale", 12, "Not Out"),
         (1, 2025, "KYE", "Zoë Hale", 5, "not out"), (1, 2024, "KYE", "zoë hale", 1, None), (1, 2024, " ", "Nobody", 9, None),
         (1, 2024, "KYE", None, 9, None), (1, 2024, "KYE", "Sat Out", None, "did not bat")], f"export_id long, season int, {columns}")
    current = spark.createDataFrame([("KYE", "Zoë Hale", 20, "lbw: Y", 1), ("KYE", "Zoë Hale", 20, "lbw: Y", 1), ("KYE", "Zoë Hale", None, "b: Y", 3)],
                                    f"{columns}, innings_no int")
    found = [tuple(r) for r in career_batting(all_seasons(past, current, 2026)).sort("player", "season").collect()]
    assert found == [
        ("KYE", "Zoë Hale", 2024, 2, 42, 30, 42.0, None, 42, 42.0),
        ("KYE", "Zoë Hale", 2025, 1, 5, 5, None, None, 47, 47.0),
        ("KYE", "Zoë Hale", 2026, 2, 20, 20, 10.0, None, 67, pytest.approx(67 / 3)),
        ("KYE", "zoë hale", 2024, 1, 1, 1, 1.0, None, 1, 1.0)]
    later = current.withColumnRenamed("innings_no", "x").drop("x")
    change = career_batting(all_seasons(past, later, 2026).where("season <> 2025")).where("season = 2026").first().average_change
    assert change == 10.0 - 42.0
