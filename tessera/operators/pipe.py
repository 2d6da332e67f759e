"""Running outside mapper and reducer programs over Spark partitions.

``pipe_map_reduce`` is the streaming-programs pattern: every partition of
lines is piped through a mapper command, the ``key<TAB>value`` lines it
prints are combined per map partition by the reducer (sorted first, so equal
keys are adjacent), hash-partitioned by key, sorted within each partition
and piped through the reducer again.  The map-side combine means a hot key
crosses the shuffle once per map task, and hash partitioning keeps each key
in one reducer, so a key is never split across output rows.

A command that exits with a non-zero status fails its task and so the job;
no partial result is returned.  This is the one place where rows pass
through Python, because the programs are opaque; the rest stays in Spark.
"""

from __future__ import annotations

import os
import shlex
import sys
import tempfile
import uuid

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import programs
from tessera.operators import text as text_ops
from tessera.session import default_parallelism

PROGRAM_ENV = {"PYTHONIOENCODING": "utf-8", "LC_ALL": "C.UTF-8"}
KEY_VALUE = r"^(.*)\t([^\t]*)$"


def send_file(spark: SparkSession, path: str) -> str:
    """Send a file of this machine to every executor; returns the path that commands find it under."""
    spark.sparkContext.addFile(path)
    # Executors keep sent files in the folder that their commands start in.
    root = SparkFiles.getRootDirectory() if spark.sparkContext.master.startswith("local") else "."
    return os.path.join(root, os.path.basename(path))


def program_command(spark: SparkSession, program: str, *args: str) -> str:
    """Command line that runs a program of ``operators/programs`` on any executor."""
    source = os.path.join(os.path.dirname(programs.__file__), f"{program}.py")
    return shlex.join([sys.executable, send_file(spark, source), *args])


def _send_lines(spark: SparkSession, rows: DataFrame, name: str) -> str:
    """Send the tab-separated rows of a small table to every executor."""
    path = os.path.join(tempfile.mkdtemp(prefix="tessera-lookup-"), f"{name}-{uuid.uuid4().hex[:12]}.tsv")
    with open(path, "w", encoding="utf-8") as file:
        file.writelines("\t".join(row) + "\n" for row in rows.toLocalIterator())
    return send_file(spark, path)


def _lines_frame(spark: SparkSession, rdd) -> DataFrame:
    return spark.createDataFrame(rdd.map(lambda s: (s,)), "line string")


def _key_value(df: DataFrame) -> DataFrame:
    return df.select(
        F.regexp_extract("line", KEY_VALUE, 1).alias("key"),
        F.col("line"),
    )


def pipe_map_reduce(lines: DataFrame, mapper: str, reducer: str, text_col: str = "text",
                    num_partitions: int | None = None, combine: bool = True,
                    env: dict[str, str] | None = None) -> DataFrame:
    """``key, value`` lines produced by piping ``lines`` through ``mapper`` and ``reducer``.

    Null lines are not sent to the mapper.  ``value`` is returned as text.
    """
    spark = lines.sparkSession
    env = env if env is not None else PROGRAM_ENV
    parts = num_partitions or default_parallelism(spark)
    source = lines.where(F.col(text_col).isNotNull()).select(text_col).rdd.map(lambda r: r[0])
    mapped = _lines_frame(spark, source.pipe(mapper, env=env, checkCode=True))
    if combine:
        local = _key_value(mapped).sortWithinPartitions("key").select("line")
        mapped = _lines_frame(spark, local.rdd.map(lambda r: r[0]).pipe(reducer, env=env, checkCode=True))
    grouped = _key_value(mapped).repartition(parts, "key").sortWithinPartitions("key").select("line")
    reduced = _lines_frame(spark, grouped.rdd.map(lambda r: r[0]).pipe(reducer, env=env, checkCode=True))
    return reduced.select(
        F.regexp_extract("line", KEY_VALUE, 1).alias("key"),
        F.regexp_extract("line", KEY_VALUE, 2).alias("value"),
    )


def piped_lemma_count(lines: DataFrame, tags: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                      text_col: str = "text", num_partitions: int | None = None) -> DataFrame:
    """Lemma counts computed by the package's mapper and reducer programs, sorted by lemma.

    Spark sends the programs to the executors, together with the stop list and
    the word-to-lemma table, which are bounded by the lookup tables, not by the
    corpus; no folder needs to be shared.
    """
    spark = lines.sparkSession
    stop = _send_lines(spark, stopwords.select("word"), "stopwords")
    lemmas = _send_lines(spark, text_ops.lemma_map(tags, lexicon), "lemmas")
    mapper = program_command(spark, "lemma_mapper", stop, lemmas)
    reducer = program_command(spark, "count_reducer")
    out = pipe_map_reduce(lines, mapper, reducer, text_col, num_partitions)
    return out.select(F.col("key").alias("lemma"), F.col("value").cast("bigint").alias("n")).orderBy("lemma")
