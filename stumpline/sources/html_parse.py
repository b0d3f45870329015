"""Turn one stored page into the raw cells the extraction jobs need.

Spark has no HTML parser (``xpath`` rejects ordinary HTML), so each page is parsed in
Python with the standard library's ``html.parser`` inside ``mapInArrow``.  The parsers
only locate elements and return their text; every cricket rule (round numbers, score
parsing, filters, casts) is applied afterwards with native Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
             "source", "track", "wbr"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def has_class(self, name):
        return name in self.classes

    def iter(self):
        """All descendant elements in document order."""
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.iter()

    def find_all(self, tag=None, cls=None):
        return [n for n in self.iter() if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls))]

    def find(self, tag=None, cls=None):
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or n.has_class(cls)):
                return n
        return None

    def text(self):
        parts = []
        for child in self.children:
            parts.append(child.text() if isinstance(child, Node) else child)
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in VOID_TAGS:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, dict(attrs), self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_tree(html: str | None) -> Node:
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def _text(node):
    return None if node is None else node.text()


def match_page(html):
    """Status tag, team-name texts, innings toggles and over blocks of a match page."""
    root = parse_tree(html)
    status = root.find(cls="o-content-meta__tag-match-status--completed")
    teams = [n.text() for n in root.find_all(cls="o-play-match-card__team-name")]
    toggles = []
    for fs in root.find_all(tag="fieldset"):
        if fs.attrs.get("name") != "innings":
            continue
        for opt in fs.find_all(cls="o-toggle__option"):
            label = opt.find(tag="label", cls="o-toggle__label")
            if label is None:
                continue
            toggles.append({"spans": [s.text() for s in label.find_all(tag="span")], "text": label.text()})
        break
    blocks = []
    for art in root.find_all(tag="article", cls="w-play-match-centre-ballbyball__over"):
        summary = None
        for li in art.find_all(tag="li", cls="w-play-match-centre-ballbyball__entry--over-summary"):
            content = li.find(cls="w-play-match-centre-ballbyball__content")
            if content is not None:
                summary = content.text()
                break
        messages = art.find_all(tag="p", cls="w-play-match-centre-ballbyball__entry--message")
        if not messages:
            messages = art.find_all(cls="w-play-match-centre-ballbyball__content")
        blocks.append({
            "title": _text(art.find(tag="h3", cls="w-play-match-centre-ballbyball__over-title")),
            "runs": _text(art.find(cls="w-play-match-centre-ballbyball__runs")),
            "wickets": _text(art.find(cls="w-play-match-centre-ballbyball__wickets")),
            "summary": summary,
            "first_message": messages[0].text() if messages else None,
        })
    return {"status": _text(status), "teams": teams, "toggles": toggles, "blocks": blocks}


def scorecard_page(html):
    """Cell texts of the ``tbody`` rows of every table, in document order."""
    root = parse_tree(html)
    tables = []
    for table in root.find_all(tag="table"):
        rows = []
        for body in table.find_all(tag="tbody"):
            for tr in body.find_all(tag="tr"):
                rows.append([td.text() for td in tr.find_all(tag="td")])
        tables.append(rows)
    return {"tables": tables}


def fixtures_page(html):
    """Sections of a fixture listing: header text and match cards (link, home, away)."""
    root = parse_tree(html)
    sections = []
    for li in root.find_all(tag="li", cls="w-fixtures-listing__item"):
        header = None
        h3 = li.find(tag="h3", cls="w-fixtures-listing__section-header")
        if h3 is not None:
            header = _text(h3.find(tag="span"))
        cards = []
        for a in li.find_all(tag="a", cls="o-play-match-card__link"):
            home = a.find(cls="o-play-match-card__team--home")
            away = a.find(cls="o-play-match-card__team--away")
            cards.append({
                "href": a.attrs.get("href"),
                "home": _text(home.find(cls="o-play-match-card__team-name")) if home is not None else None,
                "away": _text(away.find(cls="o-play-match-card__team-name")) if away is not None else None,
            })
        sections.append({"header": header, "cards": cards})
    return {"sections": sections}


def table_rows_page(html, row_class, head_class, index_class, name_class, club_class=None):
    """Rows of a leaderboard or standings table: header-cell parts and ``td`` texts."""
    root = parse_tree(html)
    rows = []
    for tr in root.find_all(tag="tr", cls=row_class):
        th = tr.find(tag="th", cls=head_class) if head_class else tr.find(tag="th")
        rows.append({
            "has_th": th is not None,
            "index": _text(th.find(cls=index_class)) if th is not None else None,
            "name": _text(th.find(cls=name_class)) if th is not None else None,
            "club": _text(th.find(cls=club_class)) if th is not None and club_class else None,
            "cells": [td.text() for td in tr.find_all(tag="td")],
        })
    return {"rows": rows}


def stats_page(html):
    return table_rows_page(html, "w-play-competition-stats__table-row", None,
                           "w-play-competition-stats__player-index",
                           "w-play-competition-stats__player-name--name",
                           "w-play-competition-stats__player-name--club")


def ladder_page(html):
    return table_rows_page(html, "w-play-competition-standings__table-row", None,
                           "w-play-competition-standings__team-index",
                           "w-play-competition-standings__team-name")
