"""Reducer program: add up ``key<TAB>count`` lines whose equal keys are adjacent.

Usage: ``python count_reducer.py``

Prints one ``key<TAB>total`` line per run of equal keys.  It serves both as
the map-side combiner and as the final reducer.  A malformed line makes the
program exit with status 2, which fails the Spark task.
"""

from __future__ import annotations

import sys


def main() -> int:
    out = sys.stdout
    current = None
    total = 0
    for raw in sys.stdin.buffer:
        line = raw.rstrip(b"\n").decode("utf-8")
        key, sep, value = line.rpartition("\t")
        if not sep or not value.isdigit():
            sys.stderr.write(f"malformed count line: {line!r}\n")
            return 2
        if key != current:
            if current is not None:
                out.write(f"{current}\t{total}\n")
            current, total = key, 0
        total += int(value)
    if current is not None:
        out.write(f"{current}\t{total}\n")
    out.flush()
    return 0


if __name__ == "__main__":
    sys.exit(main())
