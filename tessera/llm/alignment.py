"""Aligns the tokens of two tokenizers over whole texts, and scores the alignment.

Where a token of each ends at the same byte, the text falls into groups, and
the two tokens that end there are linked.  Links that are frequent in the
whole corpus show which tokens of the two vocabularies correspond.

The work on tokens is done in Arrow: lists of ids are flattened with their
parent indices, cumulative sums of token lengths give each token's end within
its document, a hash join on document and end finds the links, and a grouped
count per batch is merged by Spark.  Between the steps a document's links are
one binary value, which Spark passes on whole; it would take lists apart
number by number, at many times the memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import cut_by_size
from tessera.llm.tokens import Encoder, share_file
from tessera.session import new_work_dir, ship_package, write_and_read

#: The most frequent pairs are sent to every task, at most so many (17 bytes each); the others are joined.
MAX_SENT_PAIRS = 1_000_000

#: Bytes of text, and of links (8 each), that a task works on at once; a longer text comes alone.
TEXT_TOGETHER = 1 << 19
LINKS_TOGETHER = 1 << 21

_ENDS = np.int64(1 << 32)  # a document of a batch and an end in it make one key, as do the two ids of a link


def _offsets(array: pa.Array) -> np.ndarray:
    """Where each value of a fresh binary array starts in its data, and where the last ends."""
    return np.frombuffer(array.buffers()[1], np.int32)[: len(array) + 1].astype(np.int64)


def _data(array: pa.Array) -> memoryview:
    return memoryview(array.buffers()[2] or b"").cast("B")


class Tokens:
    """The tokens of a batch of texts: ``ids``, ``doc`` (place in the batch) and ``key`` of document and end."""

    def __init__(self, ids: list, vocabulary: pa.Array) -> None:
        lists = pa.array(ids, pa.list_(pa.int32()))
        self.ids, self.doc = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        self._bytes = vocabulary.take(self.ids)
        ends = pc.cumulative_sum(pc.binary_length(self._bytes).cast(pa.int64())).to_numpy()
        first = lists.offsets.to_numpy()
        self._before = np.concatenate([[0], ends])[first]
        self.key = self.doc * _ENDS + ends - self._before[self.doc]

    def spells(self, doc: int, text: bytes) -> bool:
        start, end = self._before[doc : doc + 2]
        return end - start == len(text) and _data(self._bytes)[start:end] == text

    def keep(self, docs: np.ndarray) -> None:
        """Drop the tokens of the documents that are not marked."""
        kept = docs[self.doc]
        self.ids, self.doc, self.key = self.ids.filter(pa.array(kept)), self.doc[kept], self.key[kept]


class Aligner:
    """Encodes texts by a file of byte ranks (a) and a SentencePiece model (b), and aligns the tokens."""

    def __init__(self, encoder: Encoder, model: bytes) -> None:
        self._a, self._b = encoder, sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        raw = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._bytes = pa.array(encoder.token_bytes(), pa.binary()), pa.array(raw, pa.binary())
        largest = max(map(len, self._bytes))
        self._written = pa.array([f"{i}{mark}".encode() for i in range(largest) for mark in ",|;"], pa.binary())

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """Counts, digest and links of each text; one that does not decode to itself has no tokens."""
        spaced = [" " + text if text else "" for text in texts]
        a = Tokens([self._a.encode_plain(text) if text else [] for text in spaced], self._bytes[0])
        b = Tokens(self._b.encode([text or "" for text in texts], num_threads=1), self._bytes[1])
        raw = [text.encode("utf-8", "surrogatepass") for text in spaced]
        exact = np.array([a.spells(i, text) and b.spells(i, text) for i, text in enumerate(raw)], dtype=bool)
        a.keep(exact)
        b.keep(exact)
        links = pa.table({"key": a.key, "a": a.ids}).join(
            pa.table({"key": b.key, "b": b.ids}), "key", join_type="inner", use_threads=False
        ).sort_by("key").combine_chunks()
        keys = links["key"].to_numpy()
        count_a, count_b, groups = [np.bincount(d, minlength=len(texts)) for d in (a.doc, b.doc, keys // _ENDS)]
        starts = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32) * np.int32(8)
        pairs = links["a"].to_numpy() * _ENDS + links["b"].to_numpy()
        linked = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(starts), pa.py_buffer(pairs)])
        digests = self._digests(a, b, keys, count_a + count_b)
        return {
            "n_a": pa.array(count_a, pa.int64()), "n_b": pa.array(count_b, pa.int64()), "n_groups": pa.array(groups, pa.int64()),
            "groups_sha256": pa.array(digests, pa.string()), "links": linked,
        }

    def _digests(self, a: Tokens, b: Tokens, keys: np.ndarray, tokens: np.ndarray) -> list[str]:
        """The hash of ``a1,a2|b1;a3|b2,b3`` of each text: ids of a and b, group after group."""
        order, written = [], []
        for side, part in enumerate((a, b)):
            group = np.searchsorted(keys, part.key)
            last = keys[group] == part.key if len(keys) else np.empty(0, bool)
            order.append(2 * group + side)
            written.append(3 * part.ids.to_numpy().astype(np.int64) + np.where(last, 1 + side, 0))
        row = np.argsort(np.concatenate(order), kind="stable")
        text = self._written.take(pa.array(np.concatenate(written)[row]))
        ends = _offsets(text)[np.concatenate([[0], np.cumsum(tokens)])]
        data = _data(text)
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(ends, ends[1:], strict=False)]


def _aligned(docs: DataFrame, vocabulary: str, model_file: str) -> DataFrame:
    """``row`` (a number of its own) and what ``Aligner.align`` gives for every document."""
    name = share_file(docs.sparkSession, vocabulary)
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = Aligner(Encoder.shared(name), model), TaskContext.get().partitionId() << 40
        for batch in cut_by_size(batches, 1, TEXT_TOGETHER):
            found = aligner.align(batch.column(1).to_pylist())
            rows = pa.array(np.arange(row, row + batch.num_rows))
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), rows, *found.values()], names=["doc_id", "row", *found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = "n_a long, n_b long, n_groups long, groups_sha256 string"
    schema = f"doc_id {id_type}, row long, {counts}, links binary"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Each link of a batch as one number, and where the links of each row start and the last end."""
    links = batch.column("links")
    ends = np.frombuffer(links.buffers()[1], np.int32)[links.offset : links.offset + len(links) + 1].astype(np.int64)
    return np.frombuffer(_data(links)[ends[0] : ends[-1]], np.int64), (ends - ends[0]) // 8


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, count, best``: the links of each pair of ids, and whether no other a has more with this b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, 0, LINKS_TOGETHER):
            pairs, count = np.unique(_keys(batch)[0], return_counts=True)
            columns = [pa.array((pairs // _ENDS).astype(np.int32)), pa.array((pairs % _ENDS).astype(np.int32)), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "count"])

    parts = aligned.select("links").mapInArrow(run, "a int, b int, count long")
    counts = write_and_read(parts.groupBy("a", "b").agg(F.sum("count").alias("count")),
                            new_work_dir(aligned.sparkSession, "token-pairs"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def align(docs: DataFrame, vocabulary: str, model_file: str, max_sent: int = MAX_SENT_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers align in every document.

    Columns: ``doc_id``; ``n_a`` and ``n_b``, the tokens by either; ``n_groups``
    and ``n_links``, the places where both end; ``n_best``, the links to the a
    that is linked most often with their b in the whole corpus, ties included;
    ``count_sum``, the corpus-wide counts of all its links added up; and
    ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Both tokenizers read a space before the text, and special tokens in it are
    plain text.  Texts that are null, empty or not restored by both have no
    tokens: zeros and an empty digest.  Null and repeated ids pass through;
    other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    aligned = write_and_read(_aligned(docs, vocabulary, model_file), new_work_dir(spark, "aligned-tokens"))
    counts = write_and_read(pair_counts(aligned), new_work_dir(spark, "token-pairs"))
    packed = F.shiftleft(F.col("a").cast("long"), 32) + F.col("b")
    sent = counts.orderBy(F.desc("count"), "a", "b").limit(max_sent).select(packed.alias("key"), "count", "best").toArrow()
    sent = sent.sort_by("key")
    known, count, best = [sent[c].to_numpy() for c in ("key", "count", "best")]
    total = counts.count()

    def places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
        return at, known[at] == keys if len(known) else np.zeros(len(keys), bool)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_by_size(batches, linked, LINKS_TOGETHER):
            keys, starts = _keys(batch)
            at, found = places(keys)
            sums = []
            for value in (best, count):
                each = np.where(found, value[at], 0) if len(known) else np.zeros(len(keys), np.int64)
                running = np.concatenate([[0], np.cumsum(each, dtype=np.int64)])
                sums.append(pa.array(running[starts[1:]] - running[starts[:-1]]))
            kept = [batch.column(c) for c in ("doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*kept, *sums], names=scored_columns)

    linked = aligned.columns.index("links")
    scored_columns = ["doc_id", "row", "n_a", "n_b", "n_groups", "groups_sha256", "n_best", "count_sum"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = aligned.mapInArrow(
        score, f"doc_id {id_type}, row long, n_a long, n_b long, n_groups long, groups_sha256 string, n_best long, count_sum long"
    )
    if total > max_sent:

        def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in cut_by_size(batches, 1, LINKS_TOGETHER):
                keys, starts = _keys(batch)
                rest = ~places(keys)[1]
                rows = np.repeat(batch.column("row").to_numpy(), np.diff(starts))
                yield pa.RecordBatch.from_arrays([pa.array(rows[rest]), pa.array(keys[rest])], names=["row", "key"])

        rare = aligned.select("row", "links").mapInArrow(others, "row long, key long")
        joined = rare.join(counts.select(packed.alias("key"), "count", "best"), "key")
        more = joined.groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("count").alias("more_count"))
        zero = F.lit(0)
        scored = scored.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", zero),
            "count_sum": F.col("count_sum") + F.coalesce("more_count", zero),
        })
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
