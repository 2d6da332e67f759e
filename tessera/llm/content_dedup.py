"""Exact de-duplication by sorting whole texts.

Sampled splitters deal the normalised texts into ranges, an external sort
inside each range puts equal texts next to each other, and comparing each
text with its neighbour in full finds the runs.  A very long run is dealt
into several pieces by document id, so that no range holds all its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import default_parallelism

#: White space that is not already one single space.
UNTIDY_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

#: Leading characters of a text that the splitters compare; the sort compares all.
SPLITTER_CHARS = 32


def normalised(text: Column) -> Column:
    """The text with each stretch of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNTIDY_SPACE, " ")


def _long_runs(docs: DataFrame, text_col: str, long_run: int) -> list[int]:
    """Hashes of the most repeated texts: at most four per shuffle partition."""
    counts = docs.groupBy(F.xxhash64(normalised(F.col(text_col))).alias("h")).count()
    top = counts.filter(F.col("count") >= long_run).orderBy(F.desc("count"), "h")
    return [r.h for r in top.limit(4 * default_parallelism(docs.sparkSession)).collect()]


def _sorted_runs(docs: DataFrame, id_col: str, text_col: str, long_run: int) -> DataFrame:
    """Every row (as the struct ``row``) with the group of equal texts it belongs to."""
    hot = _long_runs(docs, text_col, long_run)
    text = normalised(F.col(text_col))
    is_hot = F.xxhash64(text).isin(hot) if hot else F.lit(False)
    pieces = default_parallelism(docs.sparkSession)
    dealt = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.substring(text, 1, SPLITTER_CHARS).alias("head"),
        F.xxhash64(text).alias("h"),
        F.when(is_hot, F.pmod(F.xxhash64(id_col), F.lit(pieces))).otherwise(0).alias("piece"),
    )
    # A constant piece would be folded away and cost the window a second shuffle.
    splitters = ["head", "h", "piece"] if hot else ["head", "h"]
    dealt = dealt.repartitionByRange(*splitters)
    run = Window.partitionBy(*splitters, "content")
    ordered = run.orderBy(F.col("id").asc_nulls_last())
    marked = (
        dealt.withColumn("id", F.col("row")[id_col])
        .withColumn("content", normalised(F.col("row")[text_col]))
        .select(
            "row",
            "id",
            "h",
            F.sha2("content", 256).alias("text_sha256"),
            F.row_number().over(ordered).alias("place"),
            F.first("id").over(ordered).alias("first_id"),
            F.count(F.lit(1)).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
        )
    )
    if not hot:
        return marked.withColumns({"keep_id": F.col("first_id"), "group_size": F.col("n")})
    # One row per very frequent text; _long_runs bounds their number.
    whole = (
        docs.filter(is_hot)
        .groupBy(text.alias("content"))
        .agg(F.min(id_col).alias("least_id"), F.count(F.lit(1)).alias("total"))
        .select(F.sha2("content", 256).alias("text_sha256"), "least_id", "total")
    )
    return marked.join(F.broadcast(whole), "text_sha256", "left").withColumns(
        {
            "keep_id": F.when(F.col("total").isNull(), F.col("first_id")).otherwise(F.col("least_id")),
            "group_size": F.coalesce("total", "n"),
        }
    )


def _kept() -> Column:
    return (F.col("place") == 1) & F.col("first_id").eqNullSafe(F.col("keep_id"))


def duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_run: int = 1000
) -> DataFrame:
    """One row per document with the document that stands for all of the same text.

    Texts are equal when they are identical after each stretch of ASCII white
    space is replaced by one space.  Columns: ``doc_id``, ``keep_id`` (least id
    of the group), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised UTF-8 text).  A null text counts as empty.  Null ids come last:
    ``keep_id`` is null only when every id of the group is.  Of repeated rows
    with the least id one is kept.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    return _sorted_runs(docs.select(id_col, text_col), id_col, text_col, long_run).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", _kept().alias("kept"), "text_sha256"
    )


def drop_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", long_run: int = 1000
) -> DataFrame:
    """The rows that ``duplicate_groups`` keeps, with all their columns."""
    return _sorted_runs(docs, id_col, text_col, long_run).filter(_kept()).select("row.*")
