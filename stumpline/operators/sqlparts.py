"""Shared DuckDB SQL fragments for the reference queries kept beside each operator.

The operators themselves run on Spark; these fragments only build the independent SQL
statements that the tests run in DuckDB over the same tables to check the results.
"""


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def team(x: str) -> str:
    return strip(f"regexp_replace({x}, '^\\d+(st|nd|rd|th)\\s+', '')")


def name(x: str) -> str:
    return f"regexp_replace({strip(x)}, '\\s+', ' ', 'g')"


def balls(x: str) -> str:
    return f"CAST(floor({x}) * 6 + round_even(({x} - floor({x})) * 10, 0) AS INTEGER)"


def phase(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} <= 10 THEN 'powerplay' "
            f"WHEN {x} <= 30 THEN 'middle' ELSE 'death' END")


def grade_code(x: str) -> str:
    return f"coalesce(lower(regexp_extract({x}, '(?i)\\b(1st|2nd|3rd|4th)\\b', 1)), '')"


def grade_num(code: str, unknown: str = "1") -> str:
    return (f"CAST(CASE {code} WHEN '1st' THEN 1 WHEN '2nd' THEN 2 WHEN '3rd' THEN 3 "
            f"WHEN '4th' THEN 4 ELSE {unknown} END AS INTEGER)")


def not_dnb(x: str) -> str:
    return f"({x} IS NULL OR lower({strip(x)}) <> 'did not bat')"


def fine(x: str) -> str:
    h = f"lower({strip(x)})"
    return (f"CASE WHEN {x} IS NULL THEN 'unknown' WHEN {h} = 'did not bat' THEN 'did not bat' "
            f"WHEN {h} = 'not out' THEN 'not out' WHEN starts_with({h}, 'b:') THEN 'bowled' "
            f"WHEN starts_with({h}, 'lbw:') THEN 'lbw' WHEN contains({h}, 'run out') THEN 'run_out' "
            f"WHEN starts_with({h}, 'st:') THEN 'stumped' "
            f"WHEN contains({h}, 'c&b') OR starts_with({h}, 'c:') THEN 'caught' "
            f"WHEN contains({h}, 'hit wicket') THEN 'hit_wicket' WHEN contains({h}, 'retired') THEN 'retired' "
            f"ELSE 'other' END")


def coarse(x: str) -> str:
    h = f"lower({x})"
    return (f"CASE WHEN {x} IS NULL THEN 'other' "
            f"WHEN contains({h}, 'did not bat') OR contains({h}, 'not out') THEN 'not_out' "
            f"WHEN contains({h}, 'run out') THEN 'run_out' "
            f"WHEN starts_with({h}, 'c:') OR starts_with({h}, 'c&b:') THEN 'caught' "
            f"WHEN starts_with({h}, 'b:') OR starts_with({h}, 'lbw:') THEN 'bowled_lbw' ELSE 'other' END")
