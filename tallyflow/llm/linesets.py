"""The lines of texts as sets of words in order of rarity.

A word is a 48-bit number: its rarity class above 40 bits of its hash.  Every
line sorts its words by that number, so all lines agree on the order.  Words
are ASCII white space apart, and A-Z counts as lower case.  Chinese, Japanese,
Thai, Lao, Tibetan, Burmese and Khmer put no spaces between words: there, each
character with up to two that follow it is a word.  All words of half a megabyte
of text are hashed at once, without an object for each of them.

A line of few different words says little as a set.  It is marked by its words
in their order instead, so only an exact copy has the same mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLOTS = 1 << 16
MOST_LINES = 1 << 13
LONG = 80  # words, from which 64 bits of parity tell too little
TEXT_AT_ONCE = 1 << 19  # bytes; a task needs some twenty times as much memory for them
HASHED_AT_ONCE = 1 << 17
_FACTOR = 0x9E3779B97F4A7C15
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)


def _byte_values() -> np.ndarray:
    """An odd random number for each byte; none for white space."""
    values = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SPACES] = 0
    return values


_VALUES = _byte_values()
# First bytes in UTF-8 of characters of scripts without spaces, and ranges of their second bytes.
_UNSPACED = np.zeros((256, 256), bool)
for _lead, _low, _high in ((0xE0, 0xB8, 0xBF), (0xE1, 0x80, 0x82), (0xE1, 0x9E, 0x9F),
                           *((lead, 0x80, 0xBF) for lead in range(0xE3, 0xEA)),
                           (0xEF, 0xA4, 0xAB), (0xF0, 0xA0, 0xBF)):
    _UNSPACED[_lead, _low:_high + 1] = True
# Letters and digits count as characters, and so does anything beyond ASCII.
_COUNTED = np.array([b >= 0xC0 or chr(b).isalnum() and b < 0x80 for b in range(256)])


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


_UP = _powers(_FACTOR, 2 * HASHED_AT_ONCE)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), 2 * HASHED_AT_ONCE)


@dataclass
class Words:
    """The words of some texts, of which the first has the number ``first``."""

    first: int
    edges: np.ndarray   # where each text starts, and the end
    text: np.ndarray    # the bytes of all
    starts: np.ndarray  # where each word starts
    joined: np.ndarray  # whether a word is a character that the next word continues

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: a polynomial of its bytes, mixed."""
        found = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(found):
            low = self.starts[at]
            until = max(at + 1, int(np.searchsorted(self.starts, low + HASHED_AT_ONCE)))
            high = self.starts[until] if until < len(found) else len(self.text)
            up = _UP if high - low <= len(_UP) else _powers(_FACTOR, high - low)
            starts = self.starts[at:until] - low
            sums = np.add.reduceat(_VALUES[self.text[low:high]] * up[:high - low], starts)
            found[at:until] = sums * _DOWN[starts]
            at = until
        if self.joined.any():
            one = np.flatnonzero(self.joined)
            two = one[self.joined[one + 1]]
            alone = found.copy()
            found[one] += alone[one + 1] * np.uint64(0xA0761D6478BD642F)
            found[two] += alone[two + 2] * np.uint64(0xE7037ED1A0B428DB)
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def words_of(texts: pa.Array) -> Iterator[Words]:
    """The words of ``texts``, which has no nulls, some texts at a time."""
    texts = texts.cast(pa.large_binary())
    _, places, held = texts.buffers()
    edges = np.frombuffer(places, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(held or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(edges, edges[first] + TEXT_AT_ONCE, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        text, own = data[edges[first]:edges[last]], edges[first:last + 1] - edges[first]
        inside = (_VALUES != 0)[text]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        begin = own[own < len(text)]
        fresh[begin] = inside[begin]
        high = np.flatnonzero(text[:-1] >= 0xE0)
        high = high[_UNSPACED[text[high], text[high + 1]]]
        after = high + np.where(text[high] >= 0xF0, 4, 3)
        fresh[high] = True
        fresh[after[after < len(text)]] |= inside[after[after < len(text)]]
        starts = np.flatnonzero(fresh)
        joined = np.zeros(len(starts), bool)
        if len(high):
            continues = np.zeros(len(text) + 4, bool)
            continues[high] = True
            continues[own] = False
            joined[np.searchsorted(starts, high[continues[after]])] = True
        yield Words(first, own, text, starts, joined)
        first = last


def rarity_classes(counts: np.ndarray) -> np.ndarray:
    """One of 256 classes per slot, in steps of a sixth of a doubling."""
    return np.minimum(np.log2(counts + 1) * 6, 255).astype(np.uint64)


@dataclass
class LineSets:
    """Sets of several lines: ``words`` of line ``i`` from ``edges[i]`` to ``edges[i + 1]``."""

    text: np.ndarray    # which text the line belongs to
    number: np.ndarray  # its number there
    words: np.ndarray
    edges: np.ndarray
    few: np.ndarray     # lines of too few words to be compared as sets
    exact: np.ndarray   # two marks of each of those lines, from its words in order

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.edges)

    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Two 64-bit marks of each line; of a set, the second has the parity of its words per bit."""
        mixed = self.words * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        first = self.edges[:-1]
        bits = np.uint64(1) << (mixed & np.uint64(63))
        marks = np.add.reduceat(mixed * mixed, first), np.bitwise_xor.reduceat(bits, first)
        for mark, exact in zip(marks, self.exact):
            mark[self.few] = exact
        return marks[0].view(np.int64), marks[1].view(np.int64)

    def wide_parities(self) -> pa.Array:
        """The parity of the words per bit of 256, for lines of at least ``LONG`` words."""
        long = self.sizes >= LONG
        slot = self.words[np.repeat(long, self.sizes)] & np.uint64(255)
        line = np.repeat(np.arange(long.sum()), self.sizes[long])
        bits = np.zeros((long.sum(), 4), np.uint64)
        np.bitwise_xor.at(bits, (line, (slot >> np.uint64(6)).astype(np.int64)),
                          np.uint64(1) << (slot & np.uint64(63)))
        edges = np.concatenate(([0], np.cumsum(long * 32))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(long),
                                     [None, pa.py_buffer(edges), pa.py_buffer(bits)])


def line_sets(texts: pa.Array, classes: np.ndarray, fewest: int,
              shortest: int | None = None) -> Iterator[LineSets]:
    """Sets of all lines with at least ``fewest`` different words, some lines at a time.

    Lines of fewer words come too if they have at least ``shortest`` characters
    (letters, digits and all beyond ASCII).
    """
    for words in words_of(texts):
        breaks = np.flatnonzero(words.text == ord("\n"))
        lines = np.sort(np.concatenate((words.edges[:-1], breaks + 1)))
        # Of lines that start at one place, all but the last are empty.
        edges = np.searchsorted(words.starts, np.append(lines, len(words.text)))
        first_lines = np.arange(len(words.edges) - 1) + np.searchsorted(breaks, words.edges[:-1])
        lengthy = np.zeros(len(lines), bool)
        if shortest is not None:
            counted = np.zeros(len(words.text) + 1, np.int32)
            np.cumsum(_COUNTED[words.text], out=counted[1:])
            lengthy = np.diff(counted[np.append(lines, len(words.text))]) >= shortest
        long = np.flatnonzero((np.diff(edges) >= fewest) | lengthy)
        owner = np.searchsorted(first_lines, long, "right") - 1
        hashes = words.hashes()
        for at in range(0, len(long), MOST_LINES):
            own = slice(at, at + MOST_LINES)
            sizes = edges[long[own] + 1] - edges[long[own]]
            line = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(line)) + np.repeat(edges[long[own]] - np.cumsum(sizes) + sizes, sizes)
            yield _sets(hashes[place], line.astype(np.uint64), words.first + owner[own],
                        long[own] - first_lines[owner[own]], classes, fewest, lengthy[long[own]])


def _in_order(hashes: np.ndarray, line: np.ndarray) -> np.ndarray:
    """Two marks of each line that depend on all its words and their order."""
    if not len(line):
        return np.zeros((2, 0), np.uint64)
    first = np.flatnonzero(np.diff(line, prepend=line[0] + np.uint64(1)))
    place = np.arange(len(line)) - np.repeat(first, np.diff(np.append(first, len(line))))
    mixed = (hashes + place.astype(np.uint64) * np.uint64(_FACTOR)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(31)
    again = mixed * np.uint64(0x94D049BB133111EB)
    again ^= again >> np.uint64(29)
    return np.stack([np.add.reduceat(mixed * mixed, first), np.add.reduceat(again * again, first)])


def _sets(hashes: np.ndarray, line: np.ndarray, owner: np.ndarray, number: np.ndarray,
          classes: np.ndarray, fewest: int, lengthy: np.ndarray) -> LineSets:
    ordered = line
    keys = ((line << np.uint64(48)) | (classes[hashes & np.uint64(SLOTS - 1)] << np.uint64(40))
            | (hashes >> np.uint64(24)))
    keys.sort()
    keys = keys[np.diff(keys, prepend=keys[0] + np.uint64(1)) != 0]
    line = (keys >> np.uint64(48)).astype(np.int64)
    counts = np.bincount(line, minlength=len(owner))
    few = counts < fewest
    kept = ~few | lengthy
    words = keys[kept[line]] & np.uint64((1 << 48) - 1)
    exact = (few & lengthy)[ordered.astype(np.int64)]
    return LineSets(owner[kept], number[kept], words, np.concatenate(([0], np.cumsum(counts[kept]))),
                    few[kept], _in_order(hashes[exact], ordered[exact]))
