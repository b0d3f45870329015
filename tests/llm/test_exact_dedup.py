from __future__ import annotations

import hashlib
from collections import defaultdict

from stumpline.llm.exact_dedup import drop_duplicates, duplicate_groups, mark_candidates, run_duplicate_documents


def check(rows, docs):
    groups = defaultdict(list)
    for key, text in docs:
        groups[text or ""].append(key)
    by_text = {hashlib.sha256(t.encode()).hexdigest(): keys for t, keys in groups.items()}
    assert len(rows) == len(docs)
    for r in rows:
        keys = by_text[r.text_sha256]
        assert (r.keep_id, r.group_size, r.kept) == (max(keys), len(keys), r.doc_id == max(keys))


def test_groups_match_a_plain_dictionary(spark):
    long = "ab " * 400
    docs = [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, ""), (6, long + "x"), (7, long + "y"), (8, long + "x"),
            (9, "ä"), (10, "a "), (11, "A")] + [(100 + i, "copy") for i in range(300)]
    check(duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string")).collect(), docs)


def test_only_possible_duplicates_have_their_content_hashed(spark):
    df = spark.createDataFrame([(i, f"text {i} " * 3) for i in range(200)] + [(500, "text 7 " * 3)],
                               "doc_id long, text string")
    marked = {r.doc_id for r in mark_candidates(df, "text", "flag").filter("flag").collect()}
    assert {7, 500} <= marked and len(marked) < 10


def test_one_row_of_each_text_stays(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (2, "a", 2), (None, "b", 3), (None, "b", 4), (3, None, 5)],
                               "doc_id long, text string, row int")
    rows = drop_duplicates(df).collect()
    assert sorted((r.text or "", r.doc_id or -1) for r in rows) == [("", 3), ("a", 2), ("b", -1)]
    assert drop_duplicates(df.limit(0)).count() == duplicate_groups(df.limit(0)).count() == 0


def test_documents(spark, sf_small):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    check(run_duplicate_documents(spark, sf_small).collect(), docs)
