"""Fast exact token ids for large corpora.

A byte-level BPE splits a text into words, numbers, signs and white space before it merges bytes, and
merges never cross those pieces. So pieces that come again are remembered. This gives the ids of
encoding the whole text, in a fraction of the time. Texts that hold one of the tokenizer's added tokens
are encoded whole.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Pieces that a task remembers; when there are more, those it met longest ago go.
REMEMBERED = 600_000
#: Marks for pieces met once. Most of a corpus's different pieces never come again, so remembering them all would only take memory.
MARKS = 1 << 22

# The split that byte-level BPE tokenizers make, for texts of ASCII, Latin letters and common signs. A text
# with any other character leaves a gap between the pieces, and the tokenizer itself splits it.
_LETTERS, _SIGNS, _SPACES = "A-Za-zÀ-ÖØ-öø-ɏ", "\\x00-\\x08\\x0e-\\x1f!-/:-@\\[-`{-\\x7f‘’“”–—…€", "\\t-\\r "
_PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[{_SIGNS}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: itself, or the next free one."""
    letters = set(pre_tokenizers.ByteLevel.alphabet())
    free = iter(sorted(c for c in letters if ord(c) > 255))
    return {b: chr(b) if chr(b) in letters else next(free) for b in range(256)}


class TextEncoder:
    """Encodes texts with a tokenizer file; ids come as unsigned 32-bit numbers in memory order
    (little-endian on all common machines)."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            made = json.load(f)
        split = made.get("pre_tokenizer") or {}
        self.splits_alike = (not made.get("normalizer") and split.get("type") == "ByteLevel" and split.get("use_regex", True)
                         and not split.get("add_prefix_space") and made["model"].get("type") == "BPE")
        #: Tokens that the tokenizer looks for before it splits a text, such as an end mark.
        self.added = [t["content"] for t in made.get("added_tokens") or []]
        self.letters = _byte_letters()
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.met = bytearray(MARKS)

    def _word(self, piece: str) -> bytes:
        """The ids of one of the tokenizer's own pieces, which bytes are merged within."""
        ids = self.older.get(piece)
        if ids is None:
            letters = (piece if piece.isascii() else piece.encode().decode("latin-1")).translate(self.letters)
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()
            mark = hash(piece) % MARKS
            if not self.met[mark]:
                self.met[mark] = 1
                return ids
        if len(self.words) >= REMEMBERED // 2:  # words in use move over from the older half as they are met
            self.older = self.words
            self.words = {}
            self.met = bytearray(MARKS)
        self.words[piece] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.splits_alike or any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        pieces = _PIECES.findall(text)
        if sum(map(len, pieces)) != len(text):
            pieces = [text[i:j] for _, (i, j) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        ids = list(map(self.words.get, pieces))
        if None in ids:
            ids = [known or self._word(piece) for known, piece in zip(ids, pieces, strict=True)]
        return b"".join(ids)

    def byte_lengths(self) -> np.ndarray:
        """How many bytes of text each id stands for (byte-level tokenizers write a letter for each)."""
        out = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            out[i] = len(token.encode()) if token in self.added else len(token)
        return out


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The task process's own encoder for a tokenizer file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def encode_batch(path: str, texts: pa.Array, end_id: int | None = None) -> list[bytes]:
    """The ids of each text, followed by ``end_id`` if given; null counts as empty."""
    own, end = encoder(path), b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    return [own.encode(text.as_py()) + end for text in texts]


def checksum(ids: bytes | memoryview) -> int:
    return zlib.crc32(ids)
