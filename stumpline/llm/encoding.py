"""Token ids of many texts by the ``tokenizers`` library, which encodes each distinct piece once.

A byte-pair encoder first splits a text into pieces (words, numbers, punctuation) and encodes
each by itself. Pieces repeat, so their ids are kept. Texts with characters outside Latin
scripts, where the splitting rules need more than the classes below, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct

from tokenizers import Tokenizer

#: Pieces kept by a process; beyond it they are forgotten and encoded anew.
KEPT_PIECES = 1_000_000
_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\\t-\\r \\x85\\xa0"
_OTHER = f"[^{_SPACE}{_LETTER}{_NUMBER}]+"
_SHORT = "'(?:s|t|re|ve|m|ll|d)"
# Byte-level vocabularies write bytes as characters: printable ones as themselves, others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_AS_CHARACTERS = dict(zip([b for b in range(256) if b not in _PRINTABLE], range(256, 512)))
#: Characters whose class the patterns below know.
_UNKNOWN = re.compile("[^\\x00-\\u024f\\u2010-\\u2027\\u2030-\\u205e]")
_WITH_SPACES = re.compile(f" ?[{_LETTER}]+|{_SHORT}| ?[{_NUMBER}]+| ?{_OTHER}|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_WITHOUT_SPACES = re.compile(f"[{_LETTER}]+|{_SHORT}|[{_NUMBER}]|{_OTHER}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to ids, stored as little-endian unsigned 32-bit integers.

    Takes byte-level vocabularies and those with lower case and word ends. As in the library's own
    call, a string that spells one of the vocabulary's added tokens gets that token's id.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        self.lower = vocabulary["normalizer"] is not None
        self.added = [token["content"].lower() if self.lower else token["content"] for token in vocabulary["added_tokens"]]
        self.pattern = _WITHOUT_SPACES if self.lower else _WITH_SPACES
        self.ids: dict[str, bytes] = {}

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces, which the vocabulary's model encodes without splitting them again."""
        encode = self.tokenizer.model.tokenize
        found = (encode(x.encode().decode("latin-1").translate(_AS_CHARACTERS)) for x in pieces)
        return [struct.pack(f"<{len(x)}I", *[token.id for token in x]) for x in found]

    def _encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: list[str]) -> list[bytes]:
        cased = [t.lower() for t in texts] if self.lower else texts
        plain = [(t.isascii() or not _UNKNOWN.search(t)) and not any(token in c for token in self.added)
                 for t, c in zip(texts, cased)]
        pieces = [self.pattern.findall(c) if p else () for c, p in zip(cased, plain)]
        if len(self.ids) > KEPT_PIECES:
            self.ids.clear()
        known = self.ids
        missing = list(set().union(*pieces).difference(known))
        known.update(zip(missing, self._encode_pieces(missing)))
        return [b"".join(map(known.__getitem__, own)) if p else self._encode_whole(t)
                for t, p, own in zip(texts, plain, pieces)]


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The process's encoder for this vocabulary file."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]
