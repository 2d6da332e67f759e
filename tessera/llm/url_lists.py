"""Filters captured pages by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Periods in which an address is listed, from dated entries that add or remove it.

    ``entries`` has ``list_name``, ``address`` (a host, or a host and leading
    path segments), ``action`` (``add`` or ``remove``) and ``listed_at``.  Each
    entry holds until the next one for the same address; of entries at the
    same moment a removal wins.  Rows with a null in any of these are ignored.
    """
    known = entries.select("list_name", F.lower(F.rtrim(F.col("address"), F.lit("/"))).alias("address"), "action", "listed_at")
    moments = known.dropna().groupBy("list_name", "address", "listed_at").agg(F.max("action").alias("action"))
    later = Window.partitionBy("list_name", "address").orderBy("listed_at")
    periods = moments.withColumn("valid_until", F.lead("listed_at").over(later)).filter("action = 'add'")
    return periods.select("list_name", "address", F.col("listed_at").alias("valid_from"), "valid_until")


def addresses(url: Column, deepest: Column) -> Column:
    """Every address that covers a URL: its host and parent domains, and the host with leading path segments.

    ``deepest`` is the largest number of parts, host included, that an address need have.
    """
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    segments = F.filter(F.split(rest, "/"), lambda s: s != "")
    host = F.lower(F.regexp_replace(F.get(segments, F.lit(0)), r"^.*@|:[0-9]*$", ""))
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    deeper = F.when(
        F.least(F.size(segments), deepest) > 1,
        F.transform(
            F.sequence(F.lit(2), F.least(F.size(segments), deepest)),
            lambda i: F.concat_ws("/", host, F.lower(F.array_join(F.slice(segments, 2, i - 1), "/"))),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(parents, deeper)))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture: ``page_id``, ``url``, ``fetched_at``, the ``lists`` that held it then, and ``kept``.

    A capture is judged by the entries active at ``fetched_at``.  The longest
    listed address decides: a page stays unless that address is on a list
    other than ``allow``.  Captures without a URL or time match nothing and
    stay.  Other columns are ignored.
    """
    seen = captures.select("page_id", "url", "fetched_at")
    places = seen.filter("url is not null and fetched_at is not null").distinct()
    periods = validity_intervals(entries)
    deepest = entries.agg(F.coalesce(F.max(F.size(F.split(F.rtrim(F.col("address"), F.lit("/")), "/"))), F.lit(1)).alias("deepest"))
    keys = places.crossJoin(F.broadcast(deepest)).withColumn("address", F.explode(addresses(F.col("url"), F.col("deepest"))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until"))
    )
    allowed = (F.col("list_name") == "allow").cast("int")
    verdicts = (
        keys.join(periods, "address")
        .filter(active)
        .groupBy("page_id", "url", "fetched_at")
        .agg(
            F.sort_array(F.collect_set("list_name")).alias("lists"),
            F.max(F.struct(F.length("address"), allowed)).getField("col2").alias("allowed"),
        )
    )
    seen, verdicts = seen.alias("seen"), verdicts.alias("verdicts")
    key = ("page_id", "url", "fetched_at")
    same = reduce(and_, (F.col(f"seen.{c}").eqNullSafe(F.col(f"verdicts.{c}")) for c in key))
    return seen.join(verdicts, same, "left").select(
        *[f"seen.{c}" for c in key],
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
        (F.coalesce("allowed", F.lit(1)) == 1).alias("kept"),
    )
