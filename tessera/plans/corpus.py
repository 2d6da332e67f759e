"""Jobs over the text corpus: one row per line of a source file.

Two token kinds are used (see ``tessera.functions.text``): whitespace words,
which keep case and punctuation, and letter tokens, the lower-cased runs of
a-z that feed the lemma jobs.  Lemma jobs drop stop words and one-letter
words, tag each word in isolation and look its lemma up in the lexicon.
Every row counts, re-ingested copies included, unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.parse import parse_long
from tessera.functions.text import (
    BLANK_PATTERN_RE2,
    WORD_PATTERN_RE2,
    is_blank,
    letter_tokens,
    whitespace_words,
    word_count_of,
)
from tessera.operators import pipe, relational, sketch, text
from tessera.session import new_work_dir, read_table, spread, write_and_read
from tessera.sources.text_files import write_delimited
from tessera.streaming.upsert import UpsertTable

CORPUS_COLUMNS = ("doc_path", "line_no", "text", "ingested_at")


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus lines, spread over all cores when the table arrives in few splits."""
    return spread(read_table(spark, data_dir, "corpus_lines").select(*CORPUS_COLUMNS))


def lookup_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(word_tags, lemma_lexicon, stopword_list)``."""
    return (
        read_table(spark, data_dir, "word_tags").select("word", "tag"),
        read_table(spark, data_dir, "lemma_lexicon").select("word", "pos", "lemma"),
        read_table(spark, data_dir, "stopword_list").select("word"),
    )


def read_count_lines(spark: SparkSession, path: str, key: str, count_type: str = "bigint") -> DataFrame:
    """Parse ``key<TAB>count`` lines written by ``write_delimited`` back into columns."""
    lines = spark.read.text(path)
    pattern = r"^(.*)\t(-?[0-9]+)$"
    return lines.select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast(count_type).alias("n"),
    )


def file_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whitespace words (case and punctuation kept) and write ``word<TAB>count`` lines.

    The written lines are read back, so the result is what the files hold.
    """
    return word_count_lines(corpus(spark, data_dir))


def word_count_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Whitespace word counts of ``lines`` written as ``word<TAB>count`` lines and read back."""
    spark = lines.sparkSession
    counts = text.word_count(lines, text_col)
    out = new_work_dir(spark, "word_counts")
    write_delimited(counts, out)
    return read_count_lines(spark, out, "word")


def word_frequency_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace words by descending count, ties by word, with a 1-based rank."""
    counts = text.word_count(corpus(spark, data_dir), lower=True)
    ranked = relational.global_rank(counts, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n").orderBy("rank")


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace words (ties by word) with their rank."""
    counts = text.word_count(corpus(spark, data_dir))
    top = relational.most_frequent(counts, k)
    ranked = relational.top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                                        [F.col("n").desc(), F.col("word").asc()], k)
    return ranked.select("rank", "word", "n").orderBy("rank")


def lemma_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept letter tokens counted per lemma, sorted by lemma."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    return text.lemma_count(corpus(spark, data_dir), tags, lexicon, stop).orderBy("lemma")


def lemma_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma counts for each source file."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    return text.lemma_count(corpus(spark, data_dir), tags, lexicon, stop, by=["doc_path"])


def top_lemmas_per_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent lemmas of each file (ties by lemma) with their rank."""
    per_file = lemma_count_per_file(spark, data_dir)
    top = relational.top_k_per_group(per_file, ["doc_path"], [F.col("n").desc(), F.col("lemma").asc()], k)
    return top.select("doc_path", "rank", "lemma", "n")


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lemma: the number of files containing it and its total count."""
    per_file = lemma_count_per_file(spark, data_dir)
    return per_file.groupBy("lemma").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").cast("bigint").alias("n")
    )


def lemma_count_tsv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lemma counts as ``lemma<TAB>count`` lines and return the lines read back."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    counts = text.lemma_count(corpus(spark, data_dir), tags, lexicon, stop).orderBy("lemma")
    out = new_work_dir(spark, "lemma_counts")
    write_delimited(counts, out)
    return spark.read.text(out).withColumnRenamed("value", "line")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the letter-token table (doc_path, line_no, pos, word) and return it as written."""
    tokens = text.token_table(corpus(spark, data_dir))
    out = new_work_dir(spark, "corpus_tokens")
    tokens.write.parquet(out)
    return spark.read.parquet(out)


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter tokens without stop words and one-letter words; positions keep their gaps."""
    _, _, stop = lookup_tables(spark, data_dir)
    return text.content_tokens(corpus(spark, data_dir), stop)


def vocabulary_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag, part of speech and lemma of each distinct content word."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    lines = corpus(spark, data_dir).select(F.explode(letter_tokens("text")).alias("word"))
    kept = text.drop_stopwords(lines, stop).distinct()
    return text.vocabulary_lemmas(kept, tags, lexicon).select("word", "tag", "pos", "lemma")


def distinct_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop re-ingested copies (one row per file line), write the table and return it."""
    lines = corpus(spark, data_dir).dropDuplicates(["doc_path", "line_no"])
    out = new_work_dir(spark, "distinct_lines")
    lines.write.parquet(out)
    return spark.read.parquet(out)


def corpus_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank lines, tokens, characters, line range and last load, copies once."""
    measured = corpus(spark, data_dir).select(
        "doc_path", "line_no", "ingested_at",
        is_blank("text").alias("blank"),
        word_count_of("text").alias("tokens"),
        F.coalesce(F.length("text"), F.lit(0)).alias("chars"),
    )
    # Measuring first keeps the texts out of the shuffle that drops the copies.
    return measured.dropDuplicates(["doc_path", "line_no"]).groupBy("doc_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.sum("tokens").cast("bigint").alias("tokens"),
        F.sum("chars").cast("bigint").alias("chars"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max("ingested_at").alias("last_ingested"),
    )


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct whitespace words per file (HyperLogLog++, 1% standard error)."""
    words = corpus(spark, data_dir).select("doc_path", F.explode_outer(whitespace_words("text")).alias("word"))
    return sketch.approx_distinct(words, "doc_path", "word", "distinct_words", rsd=0.01)


def approx_top_words(spark: SparkSession, data_dir: str, min_share: float = 0.001) -> DataFrame:
    """Whitespace words making up at least ``min_share`` of all tokens, with their counts."""
    return sketch.frequent_words(corpus(spark, data_dir), min_share)


def piped_lemma_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lemma count computed by the outside mapper and reducer programs."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    return pipe.piped_lemma_count(corpus(spark, data_dir), tags, lexicon, stop)


def lemma_count_tagged_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemma counts with each word's part of speech taken from its line, sorted by lemma."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    return text.lemma_count_in_context(corpus(spark, data_dir), tags, lexicon, stop).orderBy("lemma")


def word_count_upsert(spark: SparkSession, data_dir: str, cutoff: str = "2024-07-01 00:00:00",
                      path: str | None = None) -> DataFrame:
    """Write the counts of lines loaded before ``cutoff``, merge in the later lines' counts.

    The merge adds counts of words already present and inserts new words;
    the merged table is left written (``merged=1`` under ``path``) and returned.
    """
    lines = corpus(spark, data_dir)
    at = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    table = UpsertTable(spark, path or new_work_dir(spark, "word_count_table"), ["word"], ["n"])
    table.merge(text.word_count(lines.where(at)), 0)
    table.merge(text.word_count(lines.where(~at)), 1)
    return table.write_merged(1)


def merge_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial counts of several runs into one total per word, written as ``word<TAB>count`` lines.

    Lines without exactly two fields or with a count that is no 64-bit integer are skipped.
    """
    fields = whitespace_words("line")
    parts = read_table(spark, data_dir, "count_lines").where(F.size(fields) == 2).select(
        F.get(fields, 0).alias("word"), parse_long(F.get(fields, 1)).alias("n"))
    out = new_work_dir(spark, "merged_counts")
    write_delimited(text.merge_counts(parts.where(F.col("n").isNotNull()), total="decimal(38,0)"), out)
    return read_count_lines(spark, out, "word", "decimal(38,0)")


def next_word_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each letter token the tokens that follow it on its line, with counts and shares."""
    tokens = corpus(spark, data_dir).select(letter_tokens("text").alias("t")).where(F.size("t") > 1)
    following = F.arrays_zip(F.slice("t", F.lit(1), F.size("t") - 1).alias("word"),
                             F.slice("t", F.lit(2), F.size("t") - 1).alias("next_word"))
    pairs = tokens.select(F.inline(following).alias("word", "next_word"))
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("n"))
    # After counting, a word has at most one row per word of the vocabulary.
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("word")))


def lemma_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each lemma in each file: its share of the file times ln(files / files with it)."""
    counts = write_and_read(lemma_count_per_file(spark, data_dir), new_work_dir(spark, "lemma_counts"))
    n_files = read_table(spark, data_dir, "corpus_lines").select("doc_path").distinct().count()
    idf = counts.groupBy("lemma").agg(F.log(F.lit(float(n_files)) / F.count(F.lit(1))).alias("idf"))
    shares = counts.withColumn("tf", F.col("n") / F.sum("n").over(Window.partitionBy("doc_path")))
    return shares.join(idf, "lemma").select("doc_path", "lemma", "tf", "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def lemma_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index (the lines of each file on which a lemma occurs) and return it."""
    tags, lexicon, stop = lookup_tables(spark, data_dir)
    found = text.lemma_count(corpus(spark, data_dir), tags, lexicon, stop, by=["doc_path", "line_no"])
    index = found.groupBy("lemma", "doc_path").agg(F.sort_array(F.collect_list("line_no")).alias("lines"))
    return write_and_read(index, new_work_dir(spark, "lemma_index"))


# SQL (DuckDB) stating the results over the corpus and lookup tables.
_WORDS_SQL = f"""
WITH words AS (
  SELECT doc_path, unnest(regexp_extract_all(text, '{WORD_PATTERN_RE2}')) AS word FROM corpus_lines
),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)"""
FILE_WORD_COUNT_SQL = _WORDS_SQL + "\nSELECT word, n FROM counts"
TOP_WORDS_SQL = _WORDS_SQL + """
SELECT (row_number() OVER (ORDER BY n DESC, word))::INT AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 100"""
WORD_FREQUENCY_RANKING_SQL = f"""
WITH words AS (SELECT unnest(regexp_extract_all(lower(text), '{WORD_PATTERN_RE2}')) AS word FROM corpus_lines),
counts AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM counts ORDER BY rank"""
APPROX_TOP_WORDS_SQL = _WORDS_SQL + """
SELECT word, n FROM counts WHERE n >= 0.001 * (SELECT sum(n) FROM counts)"""
_LEMMAS_SQL = """
WITH toks AS (
  SELECT doc_path, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM corpus_lines
),
kept AS (
  SELECT doc_path, word FROM toks
  WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stopword_list)
),
lex AS (SELECT DISTINCT word, pos, lemma FROM lemma_lexicon),
tagged AS (
  SELECT k.doc_path, k.word,
    CASE substr(t.tag, 1, 1) WHEN 'J' THEN 'adjective' WHEN 'N' THEN 'noun' WHEN 'V' THEN 'verb'
      WHEN 'R' THEN 'adverb' ELSE 'noun' END AS pos
  FROM kept k LEFT JOIN word_tags t ON t.word = k.word
),
lemmas AS (
  SELECT g.doc_path, coalesce(l.lemma, g.word) AS lemma
  FROM tagged g LEFT JOIN lex l ON l.word = g.word AND l.pos = g.pos
)"""
LEMMA_COUNT_SQL = _LEMMAS_SQL + "\nSELECT lemma, count(*) AS n FROM lemmas GROUP BY lemma ORDER BY lemma"
PIPED_LEMMA_COUNT_SQL = LEMMA_COUNT_SQL
LEMMA_COUNT_PER_FILE_SQL = _LEMMAS_SQL + "\nSELECT doc_path, lemma, count(*) AS n FROM lemmas GROUP BY doc_path, lemma"
TOP_LEMMAS_PER_FILE_SQL = _LEMMAS_SQL + """,
per_file AS (SELECT doc_path, lemma, count(*) AS n FROM lemmas GROUP BY doc_path, lemma),
ranked AS (
  SELECT doc_path, (row_number() OVER (PARTITION BY doc_path ORDER BY n DESC, lemma))::INT AS rank, lemma, n
  FROM per_file
)
SELECT * FROM ranked WHERE rank <= 10"""
WORD_DOCUMENT_FREQUENCY_SQL = _LEMMAS_SQL + """
SELECT lemma, count(DISTINCT doc_path) AS n_files, count(*) AS n FROM lemmas GROUP BY lemma"""
LEMMA_COUNT_TSV_LINES_SQL = _LEMMAS_SQL + """
SELECT lemma || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM lemmas GROUP BY lemma"""
CORPUS_TOKENS_SQL = """
WITH t AS (SELECT doc_path, line_no, regexp_extract_all(lower(text), '[a-z]+') AS toks FROM corpus_lines)
SELECT doc_path, line_no, (unnest(range(len(toks))))::INT AS pos, unnest(toks) AS word FROM t"""
CONTENT_TOKENS_SQL = """
WITH t AS (SELECT doc_path, line_no, regexp_extract_all(lower(text), '[a-z]+') AS toks FROM corpus_lines),
all_tokens AS (SELECT doc_path, line_no, (unnest(range(len(toks))))::INT AS pos, unnest(toks) AS word FROM t)
SELECT * FROM all_tokens
WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stopword_list)"""
VOCABULARY_LEMMAS_SQL = """
WITH toks AS (SELECT DISTINCT unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM corpus_lines),
kept AS (SELECT word FROM toks WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stopword_list)),
lex AS (SELECT DISTINCT word, pos, lemma FROM lemma_lexicon),
tagged AS (
  SELECT k.word, t.tag,
    CASE substr(t.tag, 1, 1) WHEN 'J' THEN 'adjective' WHEN 'N' THEN 'noun' WHEN 'V' THEN 'verb'
      WHEN 'R' THEN 'adverb' ELSE 'noun' END AS pos
  FROM kept k LEFT JOIN word_tags t ON t.word = k.word
)
SELECT g.word, g.tag, g.pos, coalesce(l.lemma, g.word) AS lemma
FROM tagged g LEFT JOIN lex l ON l.word = g.word AND l.pos = g.pos"""
DISTINCT_CORPUS_LINES_SQL = "SELECT DISTINCT doc_path, line_no, text, ingested_at FROM corpus_lines"
CORPUS_LINE_STATS_SQL = f"""
WITH d AS (SELECT DISTINCT doc_path, line_no, text, ingested_at FROM corpus_lines)
SELECT doc_path, count(*) AS lines,
  count(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '{BLANK_PATTERN_RE2}')) AS blank_lines,
  coalesce(sum(len(regexp_extract_all(text, '{WORD_PATTERN_RE2}'))), 0)::BIGINT AS tokens,
  coalesce(sum(coalesce(length(text), 0)), 0)::BIGINT AS chars,
  min(line_no) AS first_line, max(line_no) AS last_line, max(ingested_at) AS last_ingested
FROM d GROUP BY doc_path"""
WORD_COUNT_UPSERT_SQL = FILE_WORD_COUNT_SQL
MERGE_WORD_COUNTS_SQL = f"""
WITH lines AS (SELECT regexp_extract_all(line, '{WORD_PATTERN_RE2}') AS f FROM count_lines),
parts AS (
  SELECT f[1] AS word, CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS n
  FROM lines WHERE len(f) = 2
)
SELECT word, sum(n)::DECIMAL(38,0) AS n FROM parts WHERE n IS NOT NULL GROUP BY word"""
NEXT_WORD_SHARES_SQL = """
WITH t AS (SELECT regexp_extract_all(lower(text), '[a-z]+') AS toks FROM corpus_lines),
places AS (SELECT toks, unnest(range(1, len(toks))) AS i FROM t),
counts AS (SELECT toks[i] AS word, toks[i + 1] AS next_word, count(*) AS n FROM places GROUP BY ALL)
SELECT word, next_word, n, n / sum(n) OVER (PARTITION BY word) AS share FROM counts"""
LEMMA_TFIDF_SQL = _LEMMAS_SQL + """,
per_file AS (SELECT doc_path, lemma, count(*) AS n FROM lemmas GROUP BY doc_path, lemma),
weighed AS (
  SELECT doc_path, lemma, n / sum(n) OVER (PARTITION BY doc_path) AS tf,
    ln((SELECT count(*) FROM (SELECT DISTINCT doc_path FROM corpus_lines)) / count(*) OVER (PARTITION BY lemma)) AS idf
  FROM per_file
)
SELECT *, tf * idf AS weight FROM weighed"""
LEMMA_INDEX_SQL = _LEMMAS_SQL.replace("doc_path", "doc_path, line_no") + """
SELECT lemma, doc_path, list_sort(list(DISTINCT line_no)) AS lines FROM lemmas GROUP BY lemma, doc_path"""
