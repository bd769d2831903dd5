"""Token ids of whole texts, encoding each distinct word once per Python worker.

Byte-pair encoding works inside pre-tokens, which never cross white space, so
the ids of a text are those of its words one after another.  Natural text
repeats its words, and encoding a word costs about a hundred times more than
looking it up.  A word seen for the first time goes to the ``tokenizers``
library; texts whose white space could matter are encoded whole.
"""

from __future__ import annotations

import os
import re
import string
import struct
import unicodedata
from functools import lru_cache

from tokenizers import Tokenizer

#: Words and pre-tokens kept per worker before a store is emptied and refilled (about 200 bytes each).
MAX_WORDS, MAX_PIECES = 500_000, 700_000
_UNSURE_SPACE = re.compile(r"\s\s|[^\S\n ]|[\x1c-\x1f]")
_RARE_SPACE = re.compile("[\x1c-\x1f\x85]")


def _byte_characters() -> dict[int, str]:
    """Byte-level vocabularies write visible Latin-1 bytes as themselves and the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = _byte_characters()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Store(dict):
    """A dictionary that fills itself and starts afresh when full."""

    def __init__(self, make, most: int):
        self.make, self.most = make, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = ids = self.make(word)
        return ids


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)", re.IGNORECASE)
        self.special_starts = {text[0] for token in special for text in (token.lower(), token.upper())}
        self.lowers = self.tokenizer.normalizer is not None
        self.pieces = _Store(self._piece, MAX_PIECES)
        self.words = _Store(self._word if self.lowers else self._spaced, MAX_WORDS)
        self.newline = b"" if self.lowers else self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, piece: str) -> bytes:
        """One pre-token, with its leading space if it has one."""
        written = piece.encode().decode("latin-1").translate(_BYTES)
        return _packed([t.id for t in self.tokenizer.model.tokenize(written)])

    def _word(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        lower = core.lower()
        if not lower.isalpha() or "Σ" in core or not unicodedata.is_normalized("NFC", core):
            return self._whole(word)
        return self.pieces[lower] + (self.words_end(word[len(core):]) if len(core) < len(word) else b"")

    def _spaced(self, word: str) -> bytes:
        """A word after a single space."""
        core = word.rstrip(string.punctuation)
        if not core.isalpha():
            return self._whole(" " + word)
        return self.pieces[" " + core] + (self.words_end(word[len(core):]) if len(core) < len(word) else b"")

    @lru_cache(maxsize=10_000)
    def words_end(self, ending: str) -> bytes:
        return self._whole(ending)

    def __call__(self, text: str) -> bytes:
        if any(start in text for start in self.special_starts) and self.special.search(text):
            return self._whole(text)
        if self.lowers:
            if _RARE_SPACE.search(text):
                return self._whole(text)
            return b"".join(map(self.words.__getitem__, text.split()))
        if _UNSURE_SPACE.search(text):
            return self._whole(text)
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append((self._whole(first) if first else b"") + b"".join(map(self.words.__getitem__, rest)))
        return self.newline.join(lines)


@lru_cache(maxsize=4)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
