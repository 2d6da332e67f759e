"""Finds personal data by fixed forms, and by contexts learned from what those forms find.

The fixed forms (e-mail and IP addresses, card and phone numbers) give the
seeds.  The words before a seed are a pattern; patterns that many different
seeds share are looked up over all texts, and Spark scores the graph of
patterns and the values after them in rounds: a pattern is as good as the
share of its occurrences that lead to good values, a value as good as its
best pattern.  Good patterns then find values that no fixed form describes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf

from tessera.llm.rows import map_texts
from tessera.session import new_work_dir, ship_package, write_and_read

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this many different seeds.
MIN_SEEDS = 5
#: Size of the table by which tasks pass over words that are no pattern.
SLOTS = 1 << 20
#: Share of a pattern's occurrences that must lead to personal data.
MIN_CONFIDENCE = 0.6
ROUNDS = 4

Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_VALUE = re.compile(r"[^\W_](?:\S*[^\W_])?")
#: Groups of digits with at most one separator and brackets between them, over any number of words of a line.
_NUMBER = re.compile(r"[+(]{0,2}[0-9]+(?:(?:[ \t\xa0]+-[ \t\xa0]+|[-./]|\)-?[ \t\xa0]*|[ \t\xa0]+\(?)[0-9]+)*")
_GROUP = re.compile(r"[0-9]+")
#: Least and most digits of a number that is written in several words.
_DIGITS = {"phone": (7, 15), "card": (12, 19)}
_OPEN, _CLOSE = r"\s*[\[({<]\s*", r"\s*[\])}>]\s*"
_DOT = rf"(?:\.|{_OPEN}(?:dot|\.){_CLOSE}|\s+dot\s+)"
#: An address whose @ and dots may be spelled out; a bare "at" needs a dot after it.
_ADDRESS = re.compile(
    rf"[\w%+-]+(?:{_DOT}[\w%+-]+)*(?:(?:@|{_OPEN}(?:at|@){_CLOSE})[\w-]+(?:{_DOT}[\w-]+)*|\s+at\s+[\w-]+(?:{_DOT}[\w-]+)+)", re.IGNORECASE
)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from each @ so that long words cost no more."""
    floor, at = 0, text.find("@")
    while at >= 0:
        local = text[floor:at]
        start = floor + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        floor = at + 1
        if domain:
            yield start, domain.end()
            floor = domain.end()
        at = text.find("@", floor)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed forms, by kind and start, in characters, the end excluded."""
    spans = [("email", *span) for span in _emails(text)]
    for found in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def _patterns(before: list[str]) -> list[str]:
    """The last word and the last two words, in lower case."""
    last = [w.lower() for w in before[-2:]]
    return [" ".join(last[i:]) for i in range(len(last))]


def _seeds(text: str) -> Iterator[tuple[str, str, str]]:
    """Pattern, kind and value of each seed."""
    for kind, start, end in base_spans(text):
        for pattern in _patterns(text[max(0, start - 80) : start].split()):
            yield pattern, kind, text[start:end]


def _value(text: str, word: re.Match, kind: str) -> tuple[int, int] | None:
    """Where a value of this kind lies that starts in a word: a number or address over several words, or a word with a digit."""
    value = _VALUE.search(word[0])
    if not value:
        return None
    start, end = word.start() + value.start(), word.start() + value.end()
    if kind == "email" and (address := _ADDRESS.match(text, start)):
        return start, max(end, address.end())
    if kind in _DIGITS and text[start].isdigit():
        least, most = _DIGITS[kind]
        number, digits = _NUMBER.match(text, start), 0
        for group in _GROUP.finditer(text, start, number.end()) if number else ():
            digits += len(group[0])
            if digits > most:
                break
            if digits >= least:
                end = max(end, group.end())
        opened = word.start() + len(text[word.start() : start].rstrip("+("))
        if ")" in text[start:end] or "+" in text[opened:start]:
            start = opened
    return (start, end) if end - start >= 5 and any(map(str.isdigit, text[start:end])) else None


def _followed(text: str, kinds_of: Callable[[str], Sequence[str]]) -> Iterator[tuple[str, str, re.Match, tuple[int, int] | None]]:
    """Each occurrence of a pattern: its kind, the word after it, and where a value of that kind lies."""
    words = list(_WORD.finditer(text))
    lower = text.lower().split() if text.lower().isascii() else [w[0].lower() for w in words]
    for i in range(1, len(words)):
        one = lower[i - 1]
        for pattern in (one, f"{lower[i - 2]} {one}") if i > 1 else (one,):
            for kind in kinds_of(pattern):
                yield pattern, kind, words[i], _value(text, words[i], kind)


def _slots(patterns: DataFrame) -> bytes:
    """A table of fixed size that tells which kinds a pattern may have, by its checksum.

    Patterns can share a slot, so it only spares rows that a join would drop.
    """
    kind = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    slot = F.crc32(F.col("pattern").cast("binary")) % SLOTS
    rows = patterns.groupBy(slot.cast("int").alias("slot")).agg(F.bit_or(F.pow(F.lit(2), kind).cast("int")).alias("kinds"))
    found = rows.toArrow()
    table = np.zeros(SLOTS, np.uint8)
    table[found["slot"].to_numpy()] = found["kinds"].to_numpy()
    return table.tobytes()


def learn_patterns(docs: DataFrame) -> dict[str, str]:
    """Trusted patterns and the kind of data they lead to, learned from all texts."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "personal-data")
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def counted(rows_of: Callable[[str], Iterator[tuple]], schema: str) -> DataFrame:
        names = [part.split()[0] for part in schema.split(",")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = Counter(row for text in batch.column(0).to_pylist() for row in rows_of(text))
                columns = list(zip(*counts, strict=True)) or [()] * (len(names) - 1)
                types = [*[pa.string()] * (len(names) - 1), pa.int64()]
                arrays = [pa.array(c, t) for c, t in zip([*columns, list(counts.values())], types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)

        return texts.mapInArrow(run, schema)

    seeds = counted(_seeds, "pattern string, kind string, value string, n long")
    support = seeds.groupBy("pattern", "kind").agg(F.countDistinct("value").alias("seeds"))
    best = support.groupBy("pattern").agg(F.max(F.struct("seeds", "kind")).alias("best")).filter(F.col("best.seeds") >= MIN_SEEDS)
    known = write_and_read(best.select("pattern", "best.kind"), f"{folder}/patterns")
    if known.isEmpty():
        return {}
    slots = _slots(known)
    kinds_in = [[kind for i, kind in enumerate(KINDS) if bits >> i & 1] for bits in range(1 << len(KINDS))]

    def occurrences(text: str) -> Iterator[tuple[str, str, str | None, str | None]]:
        spans = base_spans(text)
        seeded = {start: text[start:end] for _, start, end in spans}
        for pattern, kind, word, value in _followed(text, lambda p: kinds_in[slots[crc32(p.encode()) % SLOTS]]):
            seed = next((seeded[i] for i in range(word.start(), word.end()) if i in seeded), None) if spans else None
            yield pattern, kind, seed or (text[slice(*value)] if value else None), "seed" if seed else None

    edges = counted(occurrences, "pattern string, kind string, value string, seed string, n long")
    edges = edges.groupBy("pattern", "kind", "value").agg(F.sum("n").alias("n"), F.max("seed").alias("seed"))
    edges = write_and_read(edges, f"{folder}/graph")
    # Every value counts once for a pattern; ordinary words after it count each time.
    weight = F.when(F.col("value").isNull(), F.col("n")).otherwise(1)
    seed_score = F.when(F.col("seed").isNotNull(), 1.0).otherwise(0.0)
    scored = edges.withColumn("score", seed_score)
    for i in range(ROUNDS):
        confidence = scored.groupBy("pattern", "kind").agg((F.sum("score") / F.sum(weight)).alias("confidence"))
        confidence = write_and_read(confidence.join(known, ["pattern", "kind"]), f"{folder}/confidence-{i}")
        found = edges.filter("value is not null").join(confidence, ["pattern", "kind"]).groupBy("value").agg(F.max("confidence").alias("found"))
        scored = edges.join(found, "value", "left").withColumn("score", F.greatest(seed_score, F.coalesce("found", F.lit(0.0))))
        scored = scored.withColumn("score", F.when(F.col("value").isNull(), 0.0).otherwise(F.col("score")))
    trusted = confidence.filter(F.col("confidence") >= MIN_CONFIDENCE).select("pattern", "kind")
    # Two words add nothing when the last one alone leads to the same kind.
    one = trusted.select(F.col("pattern").alias("last"), "kind")
    two = trusted.filter("contains(pattern, ' ')").withColumn("last", F.substring_index("pattern", " ", -1))
    needed = trusted.filter("NOT contains(pattern, ' ')").unionByName(two.join(one, ["last", "kind"], "left_anti").drop("last"))
    return {r.pattern: r.kind for r in needed.collect()}


def all_spans(text: str, patterns: dict[str, str], base: list[Span] | None = None) -> list[Span]:
    """The base spans, and what trusted patterns add outside of them, by kind and start."""
    spans = base_spans(text) if base is None else list(base)
    if patterns:
        taken = [(start, end) for _, start, end in spans]
        for _, kind, _, value in _followed(text, lambda p: (patterns[p],) if p in patterns else ()):
            if value and all(value[1] <= start or end <= value[0] for start, end in taken):
                spans.append((kind, *value))
                taken.append(value)
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of the fixed forms) and ``spans`` (all) of every text.

    A span is written ``kind:start:end``, in characters, the end excluded;
    spans are joined by commas, by kind and then start.  A null or empty text
    has none.  Null and repeated ids pass through; other columns are ignored.
    """
    patterns = learn_patterns(docs)

    def row(text: str) -> tuple[str, str]:
        base = base_spans(text)
        return joined(base), joined(all_spans(text, patterns, base))

    return map_texts(docs, "doc_id", "text", lambda: row, "base string, spans string")


def masked(text: str, patterns: dict[str, str]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in all_spans(text, patterns)):
        if start >= at:
            parts += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` masked; all columns stay and a null text stays null."""
    patterns = learn_patterns(docs)

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([None if t is None else masked(t, patterns) for t in texts.to_pylist()], pa.string())

    return docs.withColumn("text", mask(F.col("text").cast("string")))
