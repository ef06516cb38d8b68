"""Token ids of whole texts, with every different word of a task sent to the tokenizer once.

Both supported vocabularies cut a text before each run of white space, so the ids of a text are
the ids of its words in order. A word-level memory therefore gives exactly the ids of encoding
the whole text, two to three times faster.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

BYTE_BPE = "byte_bpe_50k.json"  # byte-level BPE; a word's leading space is part of the word
WORD_BPE = "word_bpe_49k.json"  # BPE with word ends; white space is dropped

# Words kept per Python worker (about 200 bytes each); the memory starts afresh beyond that.
MAX_WORDS = 500_000

# Marks that often follow a word; a word's letters and the marks after them never share a token.
_MARKS_AFTER = ".,;:!?%$&*#|)\"'"
_SPACE_BEFORE_CUT = re.compile(r"\s[ \n]")


def tokenizer_json(folder: str | None, name: str) -> str:
    """The tokenizer file's text, read once on the driver; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder(dict):
    """Maps words to packed little-endian unsigned 32-bit ids and encodes texts with them.

    ``keeps_space``: whether the vocabulary keeps white space (BYTE_BPE) or drops it (WORD_BPE).
    Strings of special tokens inside a text count as ordinary text.
    """

    def __init__(self, spec: str, keeps_space: bool):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(spec)
        self._tokenizer.encode_special_tokens = True
        self._keeps_space = keeps_space
        self._model = self._tokenizer.model
        self._marks: dict[str, bytes] = {}

    def _direct(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS_AFTER)
        if letters != word and letters.isalpha():
            marks = word[len(letters):]
            if marks not in self._marks:
                self._marks[marks] = self._direct(marks)
            return self[letters] + self._marks[marks]  # not kept: the parts are
        if word.isascii() and word.isalpha():
            # A word of plain letters is one unit of the vocabulary's merges.
            unit = "\u0120" + word if self._keeps_space else word.lower()
            ids = np.array([t.id for t in self._model.tokenize(unit)], "<u4").tobytes()
        else:
            ids = self._direct(" " + word if self._keeps_space and word[:1] != "\n" else word)
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        if len(self) > MAX_WORDS:
            self.clear()
        if not self._keeps_space:
            return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if _SPACE_BEFORE_CUT.search(text):  # white space of several characters stays together
            return self._direct(text)
        first, *words = text.replace("\n", " \n").split(" ")
        return self._direct(first) + b"".join(map(self.__getitem__, words))


@functools.lru_cache(maxsize=2)
def worker_encoder(spec: str, keeps_space: bool) -> WordEncoder:
    """The encoder of this Python worker, so that its later tasks know the earlier tasks' words."""
    return WordEncoder(spec, keeps_space)
