"""Finds licence notices: a trained classifier reads every passage, templates confirm what it finds.

Paragraphs are read in passages of ``PASSAGE`` words that overlap by half, so
a notice is seen whole on one line, wrapped over several, and amid other text.
Sparse word n-grams of each passage feed a logistic regression over the
licence families and an ``unknown`` class for all other text, whose
probability is calibrated on passages held back from fitting.  A likely
passage counts when it also holds most words of a template of its family.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import new_work_dir, write_and_read

#: How the usual notices begin, by licence family; none is longer than half a passage.
TEMPLATES = {
    "agpl": [
        "licensed under the gnu affero general public license version 3",
        "redistribute it and or modify it under the terms of the gnu affero general public license",
    ],
    "apache": ["licensed under the apache license version 2.0"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted",
        "released under the bsd license",
    ],
    "cc": [
        "licensed under cc by 4.0",
        "licensed under cc by-nc 4.0",
        "licensed under cc by-sa 4.0",
        "licensed under a creative commons attribution license",
    ],
    "epl": ["made available under the terms of the eclipse public license"],
    "gpl": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 2",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    ],
    "isc": [
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        "released under the isc license",
    ],
    "lgpl": [
        "licensed under the gnu lesser general public license version 3",
        "redistribute it and or modify it under the terms of the gnu lesser general public license",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ],
    "mpl": [
        "subject to the terms of the mozilla public license version 2.0",
        "this source code form is subject to the terms of the mozilla public license v 2.0",
    ],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
}
#: Words that licences share and that name none.
SHARED = ["the license of this", "version 2.0", "licensed", "under the terms", "permission is granted", "general public"]
UNKNOWN = "unknown"
FAMILIES = [*sorted(TEMPLATES), UNKNOWN]
PASSAGE = 48
MIN_PROBABILITY = 0.5
#: Share of a template's words that a passage must have.
MIN_COVERED = 0.8

_GRAMS = "concat(words, transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w)))"


def _words(text: str) -> str:
    """SQL for the lower-cased words of a text, with points and hyphens inside them."""
    return f"filter(split(lower({text}), '[^\\\\p{{L}}\\\\p{{N}}.-]+|[.-]+(?=[^\\\\p{{L}}\\\\p{{N}}]|$)'), w -> w <> '')"


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, and the line that turns its log-odds of a licence into calibrated ones."""

    classifier: PipelineModel
    slope: float = 1.0
    shift: float = 0.0

    def classify(self, found: DataFrame) -> DataFrame:
        """Add ``verdict``: the likeliest ``family`` and its calibrated ``probability``, of passages with ``words``."""
        scored = self.classifier.transform(found).withColumn("shares", vector_to_array("probability"))
        # Through a generator: later filters would run the classifier once for each mention of its result.
        once = scored.select(*found.columns, F.explode(F.array("shares")).alias("shares"))
        known = F.slice("shares", 1, len(FAMILIES) - 1)
        family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position(known, F.array_max(known)).cast("int"))
        licence = 1 / (1 + F.exp(-(_log_odds() * self.slope + self.shift)))
        probability = licence * F.array_max(known) / F.greatest(1 - F.element_at("shares", -1), F.lit(1e-12))
        return once.withColumn("verdict", F.struct(family.alias("family"), probability.alias("probability"))).drop("shares")


def _log_odds() -> Column:
    """Log-odds that a passage is not of the unknown class."""
    unknown = F.least(F.greatest(F.element_at("shares", -1), F.lit(1e-12)), F.lit(1 - 1e-12))
    return F.log((1 - unknown) / unknown)


def passages(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and ``tokens`` (``word`` and ``line``, from 0) of every passage of every paragraph.

    A line without words ends a paragraph.  ``row`` tells documents with the same id apart.
    """
    lines = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.expr(f"transform(split(text, '\n'), l -> {_words('l')})").alias("lines")
    )
    starts = lines.withColumn("starts", F.expr("filter(sequence(0, size(lines) - 1), i -> i = 0 OR size(lines[i]) = 0)"))
    paragraph = """transform(starts, (s, j) -> struct(
        s AS line, slice(lines, s + 1, coalesce(get(starts, j + 1), size(lines)) - s) AS lines))"""
    paragraphs = starts.filter("lines IS NOT NULL").select("row", "doc_id", F.explode(F.expr(paragraph)).alias("p"))
    tokens = "flatten(transform(p.lines, (ws, i) -> transform(ws, w -> struct(w AS word, p.line + i AS line))))"
    # Through a generator, so that the words are not made again for every passage.
    whole = paragraphs.select("row", "doc_id", F.explode(F.array(F.expr(tokens))).alias("tokens")).filter("size(tokens) > 0")
    half = PASSAGE // 2
    cut = f"transform(sequence(0, greatest(0, size(tokens) - {half} - 1), {half}), k -> slice(tokens, k + 1, {PASSAGE}))"
    return whole.select("row", "doc_id", F.explode(F.expr(cut)).alias("tokens"))


def _runs(template: str) -> str:
    """SQL for the runs of a passage's lines that hold most words of a template and cannot start later or end sooner."""
    words = list(dict.fromkeys(template.split()))
    listed, needed = f"array({', '.join(map(repr, words))})", ceil(MIN_COVERED * len(words))
    held = f"size(array_intersect({listed}, transform(filter(tokens, t -> t.line BETWEEN s AND e), t -> t.word))) >= {needed}"
    every = "sequence(tokens[0].line, element_at(tokens, -1).line)"
    ends = f"transform({every}, s -> struct(s AS line, get(filter(sequence(s, element_at(tokens, -1).line), e -> {held}), 0) AS stop))"
    shortest = f"transform(array({ends}), runs -> filter(runs, (r, i) -> r.stop IS NOT NULL AND NOT r.stop <=> get(runs, i + 1).stop))[0]"
    return f"CASE WHEN size(array_intersect({listed}, transform(tokens, t -> t.word))) >= {needed} THEN {shortest} ELSE array() END"


def _template_runs(family: str) -> str:
    return f"concat({', '.join(map(_runs, TEMPLATES[family]))})"


def fit(docs: DataFrame, background_rows: int = 500) -> LicenceModel:
    """Fit on the templates amid passages of ``background_rows`` documents, and on these passages alone.

    Documents with most words of a template in a passage are left out whole,
    because their other passages may hold parts of a notice.  A fifth of the
    examples is held back to calibrate the probability that a passage has a
    licence at all, taking passages with and without one as equally common.
    """
    spark: SparkSession = docs.sparkSession
    unknown = float(FAMILIES.index(UNKNOWN))
    pieces = [(float(FAMILIES.index(f)), t.split()) for f, texts in TEMPLATES.items() for t in texts]
    alone = [(label, words, 20.0, False) for label, words in pieces] + [(unknown, t.split(), 5.0, False) for t in SHARED]
    # Picked by id alone, so that no texts are sorted, and written, so that they are picked once.
    picked = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_rows).distinct()
    sample = docs.filter("text is not null").join(F.broadcast(picked), "doc_id", "left_semi").select("doc_id", "text")
    runs = F.expr(f"concat({', '.join(map(_template_runs, TEMPLATES))})")
    notices = F.max(F.size(runs)).over(Window.partitionBy("row"))
    plain = passages(sample).withColumn("notices", notices).filter("notices = 0")
    plain = plain.select(F.expr("transform(tokens, t -> t.word)").alias("words"))
    plain = write_and_read(plain.withColumn("dealt", F.xxhash64("words")), new_work_dir(spark, "licence-background"))
    # Each passage also takes one template, picked by its hash, at a place picked by its hash.
    listed = F.array(*[F.struct(F.lit(c).alias("label"), F.array(*map(F.lit, w)).alias("words")) for c, w in pieces])
    amid = plain.withColumn("piece", F.element_at(listed, (F.pmod("dealt", F.lit(len(pieces))) + 1).cast("int")))
    place = f"CAST(pmod(dealt DIV {len(pieces)}, {PASSAGE // 2}) AS int)"
    mixed = f"concat(slice(words, 1, {place}), piece.words, slice(words, {place} + 1, greatest(0, {PASSAGE} - {place} - size(piece.words))))"
    held = F.pmod(F.xxhash64("dealt"), F.lit(5)) == 0
    examples = (
        spark.createDataFrame(alone, "label double, words array<string>, weight double, held boolean")
        .unionByName(plain.select(F.lit(unknown).alias("label"), "words", F.lit(1.0).alias("weight"), held.alias("held")))
        .unionByName(amid.select("piece.label", F.expr(mixed).alias("words"), F.lit(1.0).alias("weight"), held.alias("held")))
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {_GRAMS} AS grams FROM __THIS__"),
        HashingTF(inputCol="grams", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-3, maxIter=40),
    ]
    return _calibrated(Pipeline(stages=stages).fit(examples.filter("NOT held")), examples.filter("held"), unknown)


def _calibrated(classifier: PipelineModel, held: DataFrame, unknown: float) -> LicenceModel:
    """The model with its log-odds of a licence fitted to held-back passages (Platt scaling)."""
    scored = classifier.transform(held).withColumn("shares", vector_to_array("probability"))
    odds = scored.select((F.col("label") != unknown).cast("double").alias("label"), _log_odds().alias("odds"))
    if odds.select("label").distinct().count() < 2:
        return LicenceModel(classifier)
    inputs = VectorAssembler(inputCols=["odds"], outputCol="features").transform(odds)
    line = LogisticRegression(regParam=1e-3, standardization=False).fit(inputs)
    slope = float(line.coefficients[0])
    return LicenceModel(classifier, slope, float(line.intercept)) if slope > 0 else LicenceModel(classifier)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``family`` and ``probability`` of each licence notice.

    Every passage of every text is classified, and ``line`` is where the
    notice starts; of runs of lines that overlap and name one family, the one
    that ends first stands for all.  Null and empty texts have no notices; null and repeated
    ids pass through, each row by itself; other columns are ignored.
    """
    read = passages(docs).withColumn("words", F.expr("transform(tokens, t -> t.word)"))
    likely = model.classify(read).filter(F.col("verdict.probability") >= MIN_PROBABILITY)
    cases = " ".join(f"WHEN '{family}' THEN {_template_runs(family)}" for family in TEMPLATES)
    runs = likely.select("row", "doc_id", "verdict.*", F.explode(F.expr(f"CASE verdict.family {cases} END")).alias("run"))
    notices = runs.groupBy("row", "doc_id", "family", "run").agg(F.max("probability").alias("probability"))
    by_end = Window.partitionBy("row", "family").orderBy("run.stop", F.desc("run.line"))
    earlier = by_end.rowsBetween(Window.unboundedPreceding, -1)
    first = notices.withColumn("covered", F.max("run.stop").over(earlier)).filter("covered IS NULL OR run.line > covered")
    return first.select("doc_id", "run.line", "family", "probability")
