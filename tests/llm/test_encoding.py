from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from stumpline.llm.encoding import Encoder, tokenizer_path

ODD = ["", " ", "\n\n  a", "Don't WE'LL 's ''s x'd", "a  b   c   d\u0085e", "№ 12½³ ǅ İstanbul ſ", "日本語 text", "é é ñ",
       "<|endoftext|> x", "a<|endoftext|>", "<|ENDOFTEXT|> <unk>x </w>", "tab\t\tx\x1c\x1fy\x00z", "“quotes” – dash… ‰", "ab" * 3000, "!!!'s 3.14,2\r\n", " x y", "🙂 ok",
       "ª º µm ×÷", "  lead", "trail  ", "a\n b\n\n\nc"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(spark, sf_small, name):
    docs = [r[0] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    plain = Tokenizer.from_file(tokenizer_path(name))
    texts = ODD + docs
    want = [x.ids for x in plain.encode_batch(texts, add_special_tokens=False)]
    encoder = Encoder(tokenizer_path(name))
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)]
        for text, a, b in zip(texts, got, want):
            assert a == b, repr(text[:80])
