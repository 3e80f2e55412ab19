"""Pre-tokenisation for byte-level vocabularies, vectorised over whole batches of texts.

The boundaries are those of the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

No regular expression runs.  Each code point is mapped to a class; the class and its
neighbours select one of nine symbols; each symbol is a transition function on eight
states.  Composition of functions is associative, so blocks of the text are composed side
by side, their results are chained, and a second pass fills in the states of all blocks
at once.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np

LETTER, NUMBER, OTHER, GAP = range(4)

#: Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000]

# What a token is open when a character has been read.
IN_WORD, IN_NUMBER, IN_OTHER, IN_GAP, SPACE_BEFORE, ONE_MORE, TWO_MORE, CLOSED = range(8)

# What a character is to the transition functions.  An apostrophe is SHORT before one of
# s t m d and LONG before re, ve or ll; a gap is LAST when no white space follows it.
SHORT, LONG, LAST_SPACE, LAST_GAP, INNER_GAP, NEW_TEXT = range(3, 9)

BLOCK = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character starts a token."""
    if symbol == NEW_TEXT:
        return CLOSED, True
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return CLOSED, False
    if symbol in (LETTER, NUMBER, OTHER):
        return symbol, state not in (symbol, SPACE_BEFORE)
    if symbol in (SHORT, LONG):
        if state in (IN_OTHER, SPACE_BEFORE):
            return IN_OTHER, False
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol == LAST_SPACE:
        return SPACE_BEFORE, True
    return IN_GAP, symbol == LAST_GAP or state != IN_GAP


_STEPS = [[_step(state, symbol) for state in range(8)] for symbol in range(9)]
#: Tables for bytes.translate, at 8 * symbol + state.
_NEXT = bytes(s for row in _STEPS for s, _ in row).ljust(256, b"\0")
_STARTS = bytes(b for row in _STEPS for _, b in row).ljust(256, b"\0")


def _look_up(table: bytes, at: np.ndarray) -> np.ndarray:
    return np.frombuffer(at.tobytes().translate(table), np.uint8).reshape(at.shape)


@cache
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = GAP
    return table


def _symbols(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    kind = _classes()[points]
    after = np.append(kind[1:], GAP)
    symbol = kind.copy()
    gap = kind == GAP
    symbol[gap] = INNER_GAP
    last = gap & (after != GAP)
    symbol[last] = np.where(points[last] == 0x20, LAST_SPACE, LAST_GAP)
    marks = np.flatnonzero(points == ord("'"))
    if len(marks):
        one, two = (np.append(points, [0, 0])[marks + k] for k in (1, 2))
        symbol[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        symbol[marks[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG
    symbol[text_starts] = NEW_TEXT
    return symbol


def _scan(symbol: np.ndarray) -> np.ndarray:
    """For each character whether it starts a token."""
    n = len(symbol)
    blocks = np.full((-(-n // BLOCK), BLOCK), NEW_TEXT, np.uint8)
    blocks.ravel()[:n] = symbol
    columns = np.ascontiguousarray(blocks.T).astype(np.uint8) * np.uint8(8)
    composed = np.tile(np.arange(8, dtype=np.uint8), (len(blocks), 1))
    for column in columns:
        composed = _look_up(_NEXT, column[:, None] + composed)
    state, entry = CLOSED, []
    for function in composed.tolist():
        entry.append(state)
        state = function[state]
    now = np.array(entry, np.uint8)
    starts = np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        at = column + now
        starts[k] = _look_up(_STARTS, at)
        now = _look_up(_NEXT, at)
    return np.ascontiguousarray(starts.T).ravel()[:n]


def split_texts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray]:
    """Split many texts at once.

    Returns the texts behind one line break each as one string, the start and the end of
    every token in it, and the number of tokens of each text.
    """
    joined = "\n" + "\n".join(texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    marks = np.zeros(len(texts), np.int64)
    np.cumsum([len(t) + 1 for t in texts[:-1]], out=marks[1:])
    at = np.flatnonzero(_scan(_symbols(points, marks)))
    ends = np.append(at[1:], len(joined))
    first = np.searchsorted(at, marks)
    counts = np.diff(np.append(first, len(at))) - 1
    real = np.ones(len(at), bool)
    real[first] = False
    return joined, at[real], ends[real], counts


def in_groups(texts: list[str], most: int = 1 << 20) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``most`` characters; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group
