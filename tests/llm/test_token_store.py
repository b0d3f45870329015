from __future__ import annotations

import zlib

import numpy as np
from tokenizers import Tokenizer

from stumpline.llm.encoding import tokenizer_path
from stumpline.llm.token_store import SequenceReader, read_documents_back, run_token_store, write_sequences


def test_every_token_comes_back_from_its_place(spark, scratch_dir):
    docs = [(i * 7 % 101, "word " * (i % 40) + str(i)) for i in range(101)] + [(200, None), (201, "x " * 3000)]
    path = tokenizer_path("byte_bpe_50k.json")
    files = write_sequences(spark.createDataFrame(docs, "doc_id long, text string"), scratch_dir, path, 2, length=16)
    plain, start = Tokenizer.from_file(path), 0
    rows = {r.doc_id: r for r in read_documents_back(files).collect()}
    stream = []
    for key, text in sorted(docs):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[key].start, rows[key].n_tokens) == (start, len(ids))
        assert rows[key].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        stream += ids
    found = []
    for file in files.orderBy("part").collect():
        reader = SequenceReader(file.path)
        assert len(reader) == file.n_sequences
        for i in range(len(reader)):
            ids, mask = reader[i]
            assert len(ids) == 16 and not ids.flags.owndata
            found += ids[np.array(mask)].tolist()
    assert found == stream


def test_null_and_repeated_keys_and_an_empty_table(spark, scratch_dir):
    df = spark.createDataFrame([(None, "a"), (5, "b"), (5, "b"), (5, None)], "doc_id long, text string")
    path = tokenizer_path("byte_bpe_50k.json")
    rows = read_documents_back(write_sequences(df, f"{scratch_dir}/a", path, 2)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in rows) == [(0, 2), (5, 1), (5, 2), (5, 2)]
    assert read_documents_back(write_sequences(df.limit(0), f"{scratch_dir}/b", path, 2)).count() == 0


def test_documents(spark, odd_dir):
    rows = run_token_store(spark, odd_dir).orderBy("doc_id").collect()
    assert len(rows) == spark.read.parquet(f"{odd_dir}/documents.parquet").count()
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
