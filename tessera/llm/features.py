"""Hashed n-gram features of texts, computed with numpy on whole texts.

Every featuriser returns the sorted distinct feature numbers of one text,
below ``2 ** bits``.  Long texts are read in overlapping stretches, so little
memory is needed beyond the text and its features.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np

Featuriser = Callable[[str], np.ndarray]

STRETCH = 1 << 19
_WHITE = re.compile(r"\s")
_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE, _WORD, _MARK = 0, 1, 2
#: Class of each character below 0x3001; the ones above count as word characters.
_CLASSES = np.array(
    [_SPACE if chr(c).isspace() else _WORD if chr(c).isalnum() or c == 0x5F else _MARK for c in range(0x3001)],
    dtype=np.uint8,
)


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _scatter(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Well spread feature numbers from raw 32-bit hashes."""
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return ((mixed ^ (mixed >> np.uint32(13))) * np.uint32(0xC2B2AE35)) >> np.uint32(32 - bits)


def _stretches(text: str, overlap: int) -> Iterator[str]:
    for start in range(0, max(1, len(text)), STRETCH):
        yield text[max(0, start - overlap) : start + STRETCH]


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    if not parts:
        return np.empty(0, np.int32)
    found = np.concatenate(parts)
    found.sort()
    return found[np.diff(found, prepend=found[:1] + np.uint32(1)) != 0].astype(np.int32)


def _grams(units: np.ndarray, orders: tuple[int, ...], seed: int) -> list[np.ndarray]:
    """Raw hashes of the runs of ``orders`` neighbouring units."""
    out, rolled = [], np.full(len(units), seed, dtype=np.uint32)
    for n in range(1, max(orders) + 1):
        if len(units) < n:
            break
        rolled = rolled[: len(units) - n + 1] * _MULTIPLIER + units[n - 1 :]
        if n in orders:
            out.append(rolled + np.uint32(n))
    return out


def char_ngrams(orders: tuple[int, ...], bits: int) -> Featuriser:
    """Distinct n-grams of the lower-cased characters, padded with one space."""

    def features(text: str) -> np.ndarray:
        parts: list[np.ndarray] = []
        for piece in _stretches(f" {text.lower()} ", max(orders) - 1):
            parts.append(_distinct([_scatter(g, bits) for g in _grams(_codes(piece), orders, 7)]).view(np.uint32))
        return _distinct(parts) if len(parts) > 1 else parts[0].view(np.int32)

    return features


def token_hashes(text: str) -> np.ndarray:
    """One hash per token: a run of letters and digits, or a run of marks."""
    codes = _codes(text)
    if not len(codes):
        return np.empty(0, np.uint32)
    kinds = np.where(codes < len(_CLASSES), _CLASSES[np.minimum(codes, len(_CLASSES) - 1)], _WORD)
    first = np.flatnonzero(np.diff(kinds, prepend=np.uint8(255)))
    place = np.arange(len(codes), dtype=np.int64)
    place -= np.repeat(first, np.diff(first, append=len(codes)))
    powers = np.cumprod(np.full(int(place.max()) + 1, _MULTIPLIER, dtype=np.uint32), dtype=np.uint32)
    sums = np.add.reduceat((codes + np.uint32(1)) * powers[place], first, dtype=np.uint32)
    return sums[kinds[first] != _SPACE]


def _whole_words(text: str) -> Iterator[str]:
    """The text in stretches that end at white space, so that no word is cut."""
    start = 0
    while start < len(text):
        space = _WHITE.search(text, start + STRETCH)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def word_ngrams(orders: tuple[int, ...], bits: int) -> Featuriser:
    """Distinct n-grams of tokens, case kept.

    A token that repeats the last or the last but one is read as the mark
    "again", so that repetition shows whatever word is repeated; a text in
    capitals only also has the mark "capitals".  Each stretch of a long text
    starts with the last tokens of the one before, so that the features are
    those of the whole text.
    """
    again, capitals = np.uint32(0xA6A17), np.uint32(0xCA9)
    carried = max(orders) + 1  # two tokens that decide about "again", and the start of an n-gram

    def features(text: str) -> np.ndarray:
        parts: list[np.ndarray] = []
        last = np.empty(0, np.uint32)
        for piece in _whole_words(text):
            tokens = np.concatenate([last, token_hashes(piece)])
            repeated = tokens.copy()
            for back in (1, 2):
                repeated[back:][tokens[back:] == tokens[:-back]] = again
            # The first two of a full carry lack the tokens before them, and were read with the last stretch.
            parts += [_scatter(g, bits) for g in _grams(repeated[2 if len(last) == carried else 0 :], orders, 11)]
            last = tokens[-carried:]
        if text.isupper():
            parts.append(_scatter(np.array([capitals]), bits))
        return _distinct(parts)

    return features
