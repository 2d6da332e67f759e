"""Sets of hashed word shingles of whole texts."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

#: Bytes of text that are hashed together.
TOGETHER = 1 << 17

_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _word_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of UTF-8 bytes, and where it starts; A-Z count as a-z."""
    solid = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(solid, prepend=False, append=False))
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(first):
        return np.empty(0, np.uint64), first
    letters = _LOWER[raw[solid]].astype(np.uint64) + np.uint64(1)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _STEP), dtype=np.uint64)
    return _mix(np.add.reduceat(letters * powers[place], starts)), first


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """One number for each run of ``words`` hashes."""
    rolled = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for i in range(words):
        rolled = rolled * _STEP + hashes[i : i + len(rolled)]
    return rolled


def _sets_of(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The shingle sets of texts that are hashed together."""
    hashes, first = _word_hashes(np.frombuffer(b" ".join(texts), dtype=np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    cuts = [0, *np.searchsorted(first, ends).tolist()]
    runs, sets = _mix(_rolled(hashes, words)), []
    for start, end in zip(cuts, cuts[1:], strict=False):
        count = end - start
        if count >= words:
            shingles = np.sort(runs[start : end - words + 1])
            sets.append(shingles[np.diff(shingles, prepend=shingles[:1] + np.uint64(1)) != 0])
        elif count:
            sets.append(_mix(_rolled(hashes[start:end], count) + np.uint64(count)))
        else:
            sets.append(hashes[:0])
    return sets


def shingle_sets(texts: Iterable[str | None], words: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are separated by ASCII white space.  A shorter text is one run; an
    empty or null one has none.  Short texts are hashed together, which is
    faster than one by one.
    """
    sets, group, size = [], [], 0
    for text in texts:
        group.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(group[-1])
        if size >= TOGETHER:
            sets += _sets_of(group, words)
            group, size = [], 0
    return sets + _sets_of(group, words) if group else sets
