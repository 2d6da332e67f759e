"""Word and lemma counting over a DataFrame of text lines.

All tokenising is done with built-in regular expressions, so it stays inside
whole-stage code generation.  Counting jobs aggregate words first (partial
aggregation shrinks the data before any shuffle) and only then map the far
smaller vocabulary to lemmas through the tag and lexicon tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import LETTER_PATTERN, letter_tokens, lower_whitespace_words, whitespace_words

# Part of speech named by the first letter of a Penn-style tag; any other tag,
# and a word without a tag, counts as a noun.
TAG_PREFIX_POS = (("J", "adjective"), ("N", "noun"), ("V", "verb"), ("R", "adverb"))
DEFAULT_POS = "noun"


def words(lines: DataFrame, text_col: str = "text", keep: Sequence[str] = (), lower: bool = False) -> DataFrame:
    """One row per whitespace word occurrence: ``keep`` columns and ``word``."""
    tokens = lower_whitespace_words(text_col) if lower else whitespace_words(text_col)
    return lines.select(*keep, F.explode(tokens).alias("word"))


def word_count(lines: DataFrame, text_col: str = "text", lower: bool = False) -> DataFrame:
    """``word, n``: occurrences of each whitespace word, case kept unless ``lower``."""
    return (
        words(lines, text_col, lower=lower)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def merge_counts(*frames: DataFrame, key: str = "word", value: str = "n", total: str = "bigint") -> DataFrame:
    """Add up partial counts given as several ``key, value`` frames; sums have the type ``total``."""
    if not frames:
        raise ValueError("merge_counts needs at least one frame")
    merged = frames[0].select(key, value)
    for f in frames[1:]:
        merged = merged.unionByName(f.select(key, value))
    return merged.groupBy(key).agg(F.sum(F.col(value).cast(total)).cast(total).alias(value))


def token_table(
    lines: DataFrame,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_path", "line_no"),
    pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """One row per letter token: ``keep`` columns, ``pos`` (0-based in its line), ``word``."""
    return lines.select(
        *keep, F.posexplode(letter_tokens(text_col, pattern)).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))


def drop_stopwords(tokens: DataFrame, stopwords: DataFrame, min_len: int = 2, word_col: str = "word") -> DataFrame:
    """Remove tokens shorter than ``min_len`` and tokens listed in ``stopwords.word``.

    The stop list is a small fixed table; Spark broadcasts it when its
    estimated size is under the broadcast threshold and shuffles otherwise.
    """
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    kept = tokens.where(F.length(word_col) >= min_len)
    return kept.join(stop, kept[word_col] == stop["_stop"], "left_anti")


def pos_of_tag(tag: Column) -> Column:
    """Part of speech for a Penn-style tag (null or unknown tag: noun)."""
    first = F.substring(tag, 1, 1)
    expr = None
    for prefix, pos in TAG_PREFIX_POS:
        expr = F.when(first == prefix, F.lit(pos)) if expr is None else expr.when(first == prefix, F.lit(pos))
    return F.coalesce(expr.otherwise(F.lit(DEFAULT_POS)), F.lit(DEFAULT_POS))


def vocabulary_lemmas(vocabulary: DataFrame, tags: DataFrame, lexicon: DataFrame, word_col: str = "word") -> DataFrame:
    """``word, tag, pos, lemma`` for each row of ``vocabulary``.

    A word is tagged in isolation, so its lemma depends only on the word: the
    tag table gives the part of speech (noun by default) and the lexicon the
    dictionary form for (word, pos); a word with no lexicon row stays as it is.
    Lexicon rows repeated for one (word, pos) are copies and count once.
    """
    t = tags.select(F.col("word").alias("_tw"), F.col("tag"))
    lex = lexicon.select(F.col("word").alias("_lw"), F.col("pos").alias("_lp"), "lemma").dropDuplicates(["_lw", "_lp"])
    tagged = vocabulary.join(t, vocabulary[word_col] == t["_tw"], "left").drop("_tw")
    tagged = tagged.withColumn("pos", pos_of_tag(F.col("tag")))
    out = tagged.join(lex, (tagged[word_col] == lex["_lw"]) & (tagged["pos"] == lex["_lp"]), "left")
    return out.withColumn("lemma", F.coalesce(F.col("lemma"), F.col(word_col))).drop("_lw", "_lp")


def content_tokens(lines: DataFrame, stopwords: DataFrame, text_col: str = "text",
                   keep: Sequence[str] = ("doc_path", "line_no"), min_len: int = 2) -> DataFrame:
    """Letter tokens without stop words and short words; ``pos`` keeps its gaps."""
    return drop_stopwords(token_table(lines, text_col, keep), stopwords, min_len)


def lemma_count(lines: DataFrame, tags: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                text_col: str = "text", by: Sequence[str] = (), min_len: int = 2) -> DataFrame:
    """``*by, lemma, n``: kept letter tokens counted per lemma (and per ``by`` columns).

    Words are counted first (partial aggregation keeps one row per word and
    map task), then the counted words are lemmatised through the small lookup
    tables and their counts added per lemma.
    """
    tokens = lines.select(*by, F.explode(letter_tokens(text_col)).alias("word"))
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    kept = tokens.where(F.length("word") >= min_len)
    kept = kept.join(stop, kept["word"] == stop["_stop"], "left_anti")
    counts = kept.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    mapped = vocabulary_lemmas(counts, tags, lexicon)
    return mapped.groupBy(*by, "lemma").agg(F.sum("n").cast("bigint").alias("n"))


def lemma_map(tags: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``word, lemma`` for every word the tag or lexicon tables know.

    Words absent from both tables are their own lemma, so this bounded table
    (its size is that of the fixed lookup tables, not of the corpus) is all an
    outside program needs to lemmatise any text.
    """
    known = tags.select("word").unionByName(lexicon.select("word")).distinct()
    mapped = vocabulary_lemmas(known, tags, lexicon).select("word", "lemma")
    return mapped.where(F.col("word") != F.col("lemma"))


# Words that fix the part of speech of the word after them in a sentence:
# determiners and possessives before a noun, infinitive "to" and modal verbs
# before a verb, degree adverbs before an adjective.
CONTEXT_POS = (
    ("noun", ("a", "an", "the", "this", "that", "these", "those", "my", "your", "his", "her", "its", "our", "their")),
    ("verb", ("to", "will", "would", "shall", "should", "can", "could", "may", "might", "must")),
    ("adjective", ("very", "too", "so", "quite", "rather")),
)


def context_pos(previous: Column) -> Column:
    """Part of speech implied by the preceding word, or null when it implies none."""
    expr = None
    for pos, cues in CONTEXT_POS:
        cond = previous.isin(list(cues))
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr


def lemma_count_in_context(lines: DataFrame, tags: DataFrame, lexicon: DataFrame, stopwords: DataFrame,
                           text_col: str = "text", min_len: int = 2) -> DataFrame:
    """``lemma, n`` where a word's part of speech comes from its sentence, not the word alone.

    Each line is tagged as a whole: the word before a token (stop words
    included, as they carry the syntax) decides its part of speech when it is
    a cue; otherwise the word's own tag decides, noun by default.  Stop words
    and short words are then dropped and the rest counted per lemma.
    """
    toks = lines.select(letter_tokens(text_col).alias("_t"))
    pairs = toks.select(F.explode(F.transform(
        "_t", lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get(F.col("_t"), i - 1)).alias("prev"))
    )).alias("p"))
    stop = stopwords.select(F.col("word").alias("_stop")).distinct()
    kept = pairs.select("p.word", context_pos(F.col("p.prev")).alias("_ctx")).where(F.length("word") >= min_len)
    kept = kept.join(stop, kept["word"] == stop["_stop"], "left_anti")
    counts = kept.groupBy("word", "_ctx").agg(F.count(F.lit(1)).alias("n"))
    t = tags.select(F.col("word").alias("_tw"), F.col("tag"))
    tagged = counts.join(t, counts["word"] == t["_tw"], "left")
    tagged = tagged.withColumn("pos", F.coalesce(F.col("_ctx"), pos_of_tag(F.col("tag"))))
    lex = lexicon.select(F.col("word").alias("_lw"), F.col("pos").alias("_lp"), "lemma").dropDuplicates(["_lw", "_lp"])
    out = tagged.join(lex, (tagged["word"] == lex["_lw"]) & (tagged["pos"] == lex["_lp"]), "left")
    out = out.withColumn("lemma", F.coalesce(F.col("lemma"), F.col("word")))
    return out.groupBy("lemma").agg(F.sum("n").cast("bigint").alias("n"))
