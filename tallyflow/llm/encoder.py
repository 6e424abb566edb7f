"""Token ids of whole texts under a byte-level BPE vocabulary.

A byte-level BPE splits a text into words before it merges anything, and a
space always starts a new word when something visible follows it.  A text can
therefore be cut at those spaces and each distinct word encoded once: the ids
are exactly those of encoding the text whole, at a fraction of the time.
"""

from __future__ import annotations

import os
import re

import numpy as np

# A space that ends a text or stands before more white space belongs to a run
# that the vocabulary may hold as one token, so no cut is made there.
_OPEN_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r" (?=\S)")
# Letters of Western languages, which every version of Unicode calls letters.
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + "".join(
    chr(c) for c in range(0xC0, 0x100) if c not in (0xD7, 0xF7))
_PLAIN_WORD = re.compile(rf"([{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")


class _Filled(dict):
    """Remembers what ``make`` returns for up to ``limit`` keys."""

    def __init__(self, make, limit: int):
        super().__init__()
        self.make = make
        self.limit = limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < self.limit:
            self[key] = value
        return value


class Encoder:
    """Encodes texts with the byte-level BPE tokenizer file at ``path``.

    ``dtype`` is the narrowest little-endian integer type that holds every id.
    At most ``remembered`` distinct words are kept, which bounds the memory.
    """

    def __init__(self, path: str, remembered: int = 250_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        size = self._tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._id_bytes = [np.array(i, self.dtype).tobytes() for i in range(size)]
        self._model = self._tokenizer.model
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {ord(c): split(c)[0][0] for c in _LETTERS}
        self._space = split(" ")[0][0]
        self._newline = self._whole("\n")
        self._stems = _Filled(self._piece, remembered)
        self._spaced = _Filled(self._word, remembered)

    def _whole(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([self._id_bytes[i] for i in ids])

    def _piece(self, piece: str) -> bytes:
        """Ids of one word spelled in the vocabulary's own characters."""
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(piece)])

    def _word(self, word: str) -> bytes:
        """Ids of ``word`` with a space before it."""
        if plain := _PLAIN_WORD.fullmatch(word):
            stem, mark = plain.groups()
            ids = self._stems[self._space + stem.translate(self._spelling)]
            return ids + self._stems[mark] if mark else ids
        head, newline, tail = word.partition("\n")
        if newline and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return self._spaced[head] + self._newline + self._start(tail)
        return self._whole(" " + word)

    def _start(self, word: str) -> bytes:
        """Ids of ``word`` at the start of a text or line."""
        if plain := _PLAIN_WORD.fullmatch(word):
            stem, mark = plain.groups()
            ids = self._stems[stem.translate(self._spelling)]
            return ids + self._stems[mark] if mark else ids
        return self._whole(word)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as ``dtype`` bytes; none for a null or empty text."""
        if not text:
            return b""
        if any(token in text for token in self._added):
            return self._whole(text)
        first, *rest = _CUT.split(text) if _OPEN_SPACE.search(text) else text.split(" ")
        return self._start(first) + b"".join(map(self._spaced.__getitem__, rest))
