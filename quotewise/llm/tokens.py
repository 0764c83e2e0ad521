"""Token ids of texts from a stored tokenizer, one word at a time.

The tokenizer in use ignores case, drops white space and never joins characters
across it, so the ids of a text are those of its words in order. Words recur, so each
worker keeps the ids of the words it has seen.
"""

from __future__ import annotations

import os
from unicodedata import is_normalized

MAX_CACHED = 400_000
TOKENIZER_FILE = "word_bpe_49k.json"

#: Byte-level vocabularies spell bytes as letters: those without a visible
#: character take the code points from 256 on, in order.
_UNSEEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(_UNSEEN)}


class WordIds(dict):
    """Little-endian 32-bit ids by word; unseen words are encoded on demand."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,;:!?")
        if core != word and core[-1:].isalnum():  # marks after a letter or digit stand apart
            return self[core] + self[word[len(core) :]]
        text = word.decode(errors="replace")
        if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
            # Nothing to normalise or split: the merges alone give the ids.
            ids = [t.id for t in self.model.tokenize(word.decode("latin-1").translate(BYTE_LETTERS))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = b"".join(i.to_bytes(4, "little") for i in ids)
        if len(word) <= 64:
            self[word] = found
        return found

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if len(self) > MAX_CACHED:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").lower().split()))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer at ``path``, loaded once in each worker."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the usual file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
