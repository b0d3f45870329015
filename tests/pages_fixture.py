"""Small stored pages built for the tests (made up for the tests, not real fixtures).

They cover a completed two-innings match, a four-innings match with line-break labels,
an abandoned match, a truncated fetch, a refetched tab, a one-toggle page, scorecards
with summary rows and a not-out score, leaderboards with a header-less row and a ladder
with a short row.
"""

from __future__ import annotations

import datetime

BASE = "https://scores.example.invalid"


def _toggle_spans(team, score):
    return (f'<div class="o-toggle__option"><input class="o-toggle__input" type="radio">'
            f'<label class="o-toggle__label"><span>{team}</span><span>{score}</span></label></div>')


def _toggle_lines(team, score):
    return (f'<div class="o-toggle__option"><input class="o-toggle__input" type="radio">'
            f'<label class="o-toggle__label">{team}\n{score}</label></div>')


def _block(title, runs, wickets, summary=None, messages=()):
    s = (f'<li class="w-play-match-centre-ballbyball__entry--over-summary">'
         f'<div class="w-play-match-centre-ballbyball__content">{summary}</div></li>') if summary is not None else ""
    m = "".join(f'<li><p class="w-play-match-centre-ballbyball__entry--message">{x}</p></li>' for x in messages)
    return (f'<article class="w-play-match-centre-ballbyball__over">'
            f'<h3 class="w-play-match-centre-ballbyball__over-title">{title}</h3>'
            f'<p class="w-play-match-centre-ballbyball__runs-wickets">'
            f'<span class="w-play-match-centre-ballbyball__runs">{runs}</span> '
            f'<span class="w-play-match-centre-ballbyball__wickets">{wickets}</span></p>'
            f'<ul>{s}{m}</ul></article>')


def match_page(status, teams, toggles, blocks, truncated=False):
    head = (f'<html><body><header><span class="o-content-meta__tag-match-status--completed">{status}</span>'
            + "".join(f'<div class="o-play-match-card__team-name">{t}</div>' for t in teams) + "</header>")
    body = ('<fieldset class="o-toggle js-toggle" name="innings">' + "".join(toggles) + "</fieldset><section>"
            + "".join(blocks) + "</section></body></html>")
    html = head + body
    return html[: len(html) // 2] if truncated else html


def scorecard_page(batting_rows, bowling_rows):
    def table(rows):
        return ("<table><thead><tr><th>x</th></tr></thead><tbody>"
                + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in r) + "</tr>" for r in rows) + "</tbody></table>")
    return f"<html><body>{table(batting_rows)}{table(bowling_rows)}</body></html>"


T0 = datetime.datetime(2026, 11, 1, 10, 0, 0)


def pages():
    m1 = f"{BASE}/match/1"
    m2 = f"{BASE}/match/2"
    m3 = f"{BASE}/match/3"
    m4 = f"{BASE}/match/4"
    m5 = f"{BASE}/match/5"
    teams1 = ["Carlton 1st XI", "Richmond 1st XI"]
    tog1 = [_toggle_spans("CAS", "9-154"), _toggle_spans("RIC", "5-156")]
    blocks1 = [
        _block("Over 2", "8", "1", "End of over 2. Bowler: A Ray. 8 runs", ["A Ray to B Lin: 4 runs"]),
        _block("Over 1", "", "0", None, ["Out! Bowled. C Dee to B Lin: out", "C Dee to B Lin: 1 run"]),
        _block("Drinks", "0", "0", None, ["Drinks"]),
    ]
    blocks1b = [_block("Over 1", "3", "0", "End of over 1. Bowler: A. Ray. 3 runs", ["A Ray to X: 3"])]
    tog2 = [_toggle_lines("1st MEL", "9d-311"), _toggle_lines("1st STK", "250"),
            _toggle_lines("2nd MEL", "90"), _toggle_lines("2nd STK", "218d")]
    teams2 = ["Melton 2nd XI", "Stkilda 2nd XI"]
    rows = []
    fid = 1

    def add(url, kind, rnd, grade, inn, html, at):
        nonlocal fid
        rows.append((fid, url, kind, rnd, grade, inn, html, at))
        fid += 1

    add(m1, "match", 3, "1st", 1, match_page("COMPLETED", teams1, tog1, blocks1), T0)
    add(m1, "match", 3, "1st", 2, match_page("COMPLETED", teams1, tog1, blocks1b, truncated=True), T0)
    add(m1, "match", 3, "1st", 2, match_page("COMPLETED", teams1, tog1, blocks1b), T0 + datetime.timedelta(hours=2))
    for i in range(1, 5):
        add(m2, "match", 4, "2nd", i, match_page("COMPLETED", teams2, tog2, [_block(f"Over {i}", "5", "1", f"Bowler: P Q{i}.")]),
            T0 + datetime.timedelta(days=1))
    add(m3, "match", 5, "3rd", None, match_page("ABANDONED", ["A 3rd XI", "B 3rd XI"], [], []), T0)
    add(m4, "match", 5, "4th", 1, match_page("COMPLETED", ["C 4th XI", "D 4th XI"],
                                            [_toggle_spans("CCC", "100")], []), T0)
    add(m5, "match", 6, "1st", 1, match_page("COMPLETED", teams1, tog1, blocks1, truncated=True), T0)
    add(m5, "match", 6, "1st", 2, match_page("COMPLETED", teams1, tog1, blocks1b), T0)
    bat = [["Ann Lee", "c: X b: Y", "52", "60", "6", "1", "86.7"], ["Bo Kim", "not out", "45*", "40", "2", "0", "1"],
           ["Cy Fox", "did not bat", "", "", "", ""], ["Extras", "", "5"], ["Total", "9-154", "154"],
           ["1-23 2-40"], ["Dee Roe", "b: Y", "x", "3"]]
    bowl = [["Ed Poe", "3.2", "0", "14", "2", "4.2", "1", "0"], ["Fay Dix", "3.4", "1", "26", "1", "7.1"],
            ["12", "1", "0", "0", "0", "0", "0", "0"], ["", "1"]]
    add(f"{m1}/scorecard", "scorecard", 3, "1st", 1, scorecard_page(bat, bowl), T0)
    add(f"{m1}/scorecard", "scorecard", 3, "1st", 2, scorecard_page(bat[:1], bowl[:1]), T0)
    add(f"{m3}/scorecard", "scorecard", 5, "3rd", 1, scorecard_page(bat, bowl), T0)
    fixtures = ('<html><body><ul>'
                '<li class="w-fixtures-listing__item"><h3 class="w-fixtures-listing__section-header"><span>Round 3</span></h3>'
                f'<a class="o-play-match-card__link" href="{m1}"><div class="o-play-match-card__team--home">'
                '<span class="o-play-match-card__team-name">Carlton 1st XI</span></div><div class="o-play-match-card__team--away">'
                '<span class="o-play-match-card__team-name">Richmond 1st XI</span></div></a>'
                f'<a class="o-play-match-card__link" href="{m4}"><div class="o-play-match-card__team--home">'
                '<span class="o-play-match-card__team-name">C</span></div></a></li>'
                '<li class="w-fixtures-listing__item"><h3 class="w-fixtures-listing__section-header"><span>Finals</span></h3>'
                f'<a class="o-play-match-card__link" href="{m5}"><div class="o-play-match-card__team--home">'
                '<span class="o-play-match-card__team-name">E</span></div><div class="o-play-match-card__team--away">'
                '<span class="o-play-match-card__team-name">F</span></div></a></li>'
                '<li class="w-fixtures-listing__item"><h3 class="w-fixtures-listing__section-header"><span>round  4</span></h3>'
                f'<a class="o-play-match-card__link" href="{m2}"><div class="o-play-match-card__team--home">'
                '<span class="o-play-match-card__team-name">Melton</span></div><div class="o-play-match-card__team--away">'
                '<span class="o-play-match-card__team-name">Stkilda</span></div></a></li>'
                '<li class="w-fixtures-listing__item"><h3 class="w-fixtures-listing__section-header"><span>Round 4</span></h3>'
                f'<a class="o-play-match-card__link" href="{m3}"><div class="o-play-match-card__team--home">'
                '<span class="o-play-match-card__team-name">A</span></div><div class="o-play-match-card__team--away">'
                '<span class="o-play-match-card__team-name">B</span></div></a></li>'
                '</ul></body></html>')
    add(f"{BASE}/grade/1/fixtures", "fixtures", None, "1st", None, fixtures, T0)
    stats = ('<html><body><table><tbody>'
             '<tr class="w-play-competition-stats__table-row"><th><div class="w-play-competition-stats__player-index">1</div>'
             '<span class="w-play-competition-stats__player-name--name"> Lee, Ann </span>'
             '<span class="w-play-competition-stats__player-name--club">Carlton CC</span></th><td>520</td><td>43.3</td></tr>'
             '<tr class="w-play-competition-stats__table-row"><td>no header</td></tr>'
             '<tr class="w-play-competition-stats__table-row"><th><div class="w-play-competition-stats__player-index">2</div>'
             '<span class="w-play-competition-stats__player-name--name">Søren, Ash</span></th><td>300</td><td>-</td></tr>'
             '</tbody></table></body></html>')
    add(f"{BASE}/grade/1/stats/batting", "batting_stats", None, "1st", None, stats, T0)
    ladder = ('<html><body><table><tbody>'
              '<tr class="w-play-competition-standings__table-row"><th><div class="w-play-competition-standings__team-index">1</div>'
              '<span class="w-play-competition-standings__team-name">Carlton 1st XI</span></th>'
              '<td>16</td><td>97</td><td>-0.887</td><td>16</td><td>0</td><td>0</td><td>99</td></tr>'
              '<tr class="w-play-competition-standings__table-row"><th><div class="w-play-competition-standings__team-index">2</div>'
              '<span class="w-play-competition-standings__team-name">Richmond 1st XI</span></th>'
              '<td>15</td><td>76</td><td>0.772</td><td>12</td></tr>'
              '</tbody></table></body></html>')
    add(f"{BASE}/grade/1/ladder", "ladder", None, "1st", None, ladder, T0)
    return rows


def pages_frame(spark):
    from stumpline.sources.tables import schema

    return spark.createDataFrame(pages(), schema("crawl_pages"))
