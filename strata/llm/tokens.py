"""Token ids of whole texts, with the repeated words of a corpus encoded once per worker."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise, repeat
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words from which a Python worker starts a new word table; it keeps one older table.
CACHED_WORDS = 100_000
#: Longer words, in bytes, are encoded each time.
CACHED_LENGTH = 64
SPECIAL = "<|"
#: Words of visible ASCII characters and accented Latin letters: lower-casing is all the normalising they need.
LATIN = re.compile("[!-~À-ÖØ-öø-įı-ſ]+")
#: The vocabulary's own split of such a word, in lower case, into parts that are encoded by themselves.
PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
#: Byte-level vocabularies write a byte as its Latin-1 character; the invisible ones follow from 256 on.
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in VISIBLE)}


class Words(dict):
    """Words and their ids, as bytes of little-endian unsigned 32-bit numbers; a new word is encoded when asked for."""

    def __init__(self, tokenizer: Tokenizer, older: dict[bytes, bytes]):
        super().__init__()
        self.tokenizer, self.merges, self.older = tokenizer, tokenizer.model, older

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(word) <= CACHED_LENGTH:
            self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        if not word:
            return b""
        if word.isalpha():  # of ASCII letters only
            ids = [token.id for token in self.merges.tokenize(word.lower().decode())]
            return pack(f"<{len(ids)}I", *ids)
        text = word.decode()
        if SPECIAL in text or not LATIN.fullmatch(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        parts = PARTS.findall(text.lower())
        if len(parts) > 1:
            return b"".join([self[part.encode()] for part in parts])
        ids = [token.id for token in self.merges.tokenize(
            parts[0].encode().decode("latin-1").translate(BYTE_CHARACTERS))]
        return pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts word by word for a word-end vocabulary, whose tokens never span white space."""

    def __init__(self, path: str):
        self.words = Words(Tokenizer.from_file(path), {})

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids, as bytes of little-endian unsigned 32-bit numbers; a null text has none.

        Arrow splits the texts at ASCII white space and finds their distinct words; only these are
        looked up in Python.
        """
        if len(self.words) > CACHED_WORDS:
            self.words.older = {}
            self.words = Words(self.words.tokenizer, self.words)
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        known = pa.array([self.words[word.encode()] for word in coded.dictionary.to_pylist()], pa.large_binary())
        ids = known.take(coded.indices)
        if not len(ids):
            return repeat(b"", len(texts))
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()]
        joined = memoryview(ids.buffers()[2] or b"")
        return (bytes(joined[start:end]) for start, end in pairwise(ends))


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for one vocabulary file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]
