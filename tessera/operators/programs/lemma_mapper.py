"""Mapper program: read text lines on stdin, print ``lemma<TAB>1`` per kept letter token.

Usage: ``python lemma_mapper.py STOPWORDS LEMMAS``

Both are text files: one stop word per line, and ``word<TAB>lemma``
lines for the words whose lemma differs from the word.  A token is a
maximal run of a-z in the lower-cased line; tokens under two letters and
stop words are dropped; any other word without a lemma line is its own lemma.
"""

from __future__ import annotations

import re
import sys

LETTERS = re.compile(r"[a-z]+")


def _lines(path: str):
    with open(path, encoding="utf-8") as fh:
        for line in fh:
            yield line.rstrip("\n")


def main(argv: list[str]) -> int:
    stop_path, lemma_path = argv[1], argv[2]
    stop = {w for w in _lines(stop_path) if w}
    lemmas = dict(line.split("\t", 1) for line in _lines(lemma_path) if "\t" in line)
    out = sys.stdout
    for raw in sys.stdin.buffer:
        text = raw.rstrip(b"\n").decode("utf-8", "replace").lower()
        for word in LETTERS.findall(text):
            if len(word) >= 2 and word not in stop:
                out.write(f"{lemmas.get(word, word)}\t1\n")
    out.flush()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
