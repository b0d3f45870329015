from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from stumpline.llm.filter_audit import audit_documents


def plain_audit(docs, labels):
    """The same counts by applying every order of filters to the documents themselves."""
    good = {k for k, q, _ in labels if q == 1}
    toxic = {k for k, _, t in labels if t == 1}
    first: dict = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(first.get(text or "", key), key)
    rows = []
    for key, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": key is not None and first[text] < key}
        rows.append((lang or "", {f for f, x in fails.items() if x}, key in good, key in toxic))
    found, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            own = left
            for step, f in enumerate(order, 1):
                lost = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                shapley[part, f] += len(lost)
                found[part, "".join(order), step] = [
                    len(left), len(lost), sum(f in r[1] for r in own) - len(lost), sum(r[1] == {f} for r in own),
                    sum(r[2] for r in lost), sum(r[3] for r in lost)]
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in found.items()}


def test_counts_equal_those_of_applying_every_order(spark, odd_dir):
    long = " ".join(f"w{i}" for i in range(120))
    docs = [(1, long, "en"), (2, long, "en"), (2, long, "en"), (3, long + " $", "de"), (4, None, None), (5, "", ""),
            (6, "A B " * 80, "en"), (7, " \x0b\r\n", "en"), (None, long, "en"), (8, long.upper() + "\x1c|", "fr"), (9, "\t" + long + "\f", "en")]
    labels = [(1, 1, 0), (2, 1, 1), (3, None, 1), (6, 0, 1), (99, 1, 1), (1, None, None)]
    given = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").limit(150).collect()
    for rows in (docs, [tuple(r) for r in given], []):
        found = audit_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                                spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, labels)
        assert len(found) == 600 * len({r[2] or "" for r in rows})
