"""SentencePiece encoding in batches of words, and decoding.

Words of the same length advance together, and hashes of their substrings are
looked up among the sorted hashes of the pieces.  For unigram models this is
a Viterbi search, one character a step, that keeps the best-scoring piece of
each word as its backpointer.  Models trained by merging are defined by the
order of merges, which no sum of scores gives, so there each step joins the
best-scoring neighbours of every word.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from tessera.llm.rows import map_texts

_SPACE = "▁"
_WORD = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: What an unknown character costs beyond the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words with more characters are merged one by one from a heap, as each step of a batch reads whole words.
LONG_WORD = 64


class PieceModel:
    """The pieces of a SentencePiece model file with byte fallback and no character rewriting."""

    def __init__(self, serialized: bytes) -> None:
        proto = model_pb2.ModelProto.FromString(serialized)
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("models that rewrite characters or spaces are not supported")
        self._prefix = _SPACE if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = [p.piece for p in proto.pieces]
        kinds = model_pb2.ModelProto.SentencePiece
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        if len(self._bytes) != 256:
            raise ValueError("the model has no piece for every byte")
        self._spelled = [b"" if p.type in (kinds.CONTROL, kinds.UNKNOWN) else p.piece.encode() for p in proto.pieces]
        for byte, i in self._bytes.items():
            self._spelled[i] = bytes([byte])
        usable = [i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self._scores = np.array([p.score for p in proto.pieces], dtype=np.float64)
        self._worst = self._scores[usable].min() - UNKNOWN_PENALTY
        by_length = defaultdict(list)
        for i in usable:
            by_length[len(self.pieces[i])].append(i)
        self._tables = {}
        for length, ids in sorted(by_length.items()):
            keys = self._prefix_hashes(self._codes([self.pieces[i] for i in ids]))[-1]
            order = np.argsort(keys)
            self._tables[length] = keys[order], np.array(ids)[order]
        self._merges = proto.trainer_spec.model_type == model_pb2.TrainerSpec.BPE
        keys, ids = (np.concatenate(part) for part in zip(*self._tables.values(), strict=True))
        order = np.argsort(keys)
        self._all = keys[order], ids[order]
        self._id_of = {self.pieces[i]: i for i in usable}
        self._known: dict[str, list[int]] = {}

    @staticmethod
    def _codes(words: list[str]) -> np.ndarray:
        """Characters by place and word."""
        flat = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        return flat.reshape(len(words), -1).T.astype(np.uint64)

    @staticmethod
    def _prefix_hashes(codes: np.ndarray) -> np.ndarray:
        hashes = np.zeros((len(codes) + 1, codes.shape[1]), dtype=np.uint64)
        for i, row in enumerate(codes):
            hashes[i + 1] = hashes[i] * _BASE + row + np.uint64(1)
        return hashes

    def _segment(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words of one length."""
        size, count = len(words[0]), len(words)
        hashes = self._prefix_hashes(self._codes(words))
        powers = np.cumprod(np.full(max(self._tables) + 1, _BASE), dtype=np.uint64)
        best, piece, back = np.zeros((size + 1, count)), np.zeros((size + 1, count), np.int32), np.ones((size + 1, count), np.int32)
        for end in range(1, size + 1):
            best[end], piece[end] = best[end - 1] + self._worst, -1
            for length, (keys, ids) in self._tables.items():
                if length > end:
                    break
                wanted = hashes[end] - hashes[end - length] * powers[length - 1]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                score = np.where(keys[at] == wanted, best[end - length] + self._scores[ids[at]], -np.inf)
                better = score > best[end]
                best[end][better], piece[end][better], back[end][better] = score[better], ids[at][better], length
        found = []
        for w, word in enumerate(words):
            ids, end = [], size
            while end:
                known = int(piece[end, w])
                raw = [known] if known >= 0 else self._raw(word[end - 1])
                ids += raw[::-1]
                end -= int(back[end, w])
            found.append(ids[::-1])
        return found

    def _merge(self, words: list[str]) -> list[list[int]]:
        """Piece ids of words of one length by a model of merges."""
        size, (keys, piece_ids) = len(words[0]), self._all
        hashes = self._prefix_hashes(self._codes(words))
        powers = np.append(np.uint64(1), np.cumprod(np.full(size, _BASE), dtype=np.uint64))

        def pieces_at(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            wanted = hashes[end, rows] - hashes[start, rows] * powers[end - start]
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return np.where(keys[at] == wanted, piece_ids[at], -1)

        def scores(rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
            joint = pieces_at(rows, start, end)
            return np.where(joint >= 0, self._scores[joint], -np.inf)

        found: list[list[int]] = [[] for _ in words]
        rows, cuts = np.arange(len(words)), np.tile(np.arange(size + 1), (len(words), 1))
        score = scores(rows[:, None], cuts[:, :-2], cuts[:, 2:])
        while len(rows):
            open_ = (score > -np.inf).any(axis=1)
            done = ~open_
            ids = pieces_at(rows[done, None], cuts[done, :-1], cuts[done, 1:])
            for row, places, known in zip(rows[done].tolist(), cuts[done].tolist(), ids.tolist(), strict=True):
                if min(known) >= 0:
                    found[row] = known
                else:
                    for place, piece in zip(places, known, strict=False):
                        found[row] += [piece] if piece >= 0 else self._raw(words[row][place])
            rows, cuts, score = rows[open_], cuts[open_], score[open_]
            if len(rows):
                gone = score.argmax(axis=1)
                cuts = cuts[np.arange(cuts.shape[1]) != gone[:, None] + 1].reshape(len(rows), -1)
                score = score[np.arange(score.shape[1]) != gone[:, None]].reshape(len(rows), -1)
                # A merge changes only what its two neighbours would make.
                for place in (gone - 1, gone):
                    near = np.flatnonzero((place >= 0) & (place < score.shape[1]))
                    at = place[near]
                    score[near, at] = scores(rows[near], cuts[near, at], cuts[near, at + 2])
        return found

    def _merge_long(self, word: str) -> list[int]:
        """Piece ids of one word by a model of merges, in near-linear time."""
        parts: list[str | None] = list(word)
        before, after = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < len(parts):
                joint = parts[left] + parts[after[left]]
                if joint in self._id_of:
                    heapq.heappush(heap, (-self._scores[self._id_of[joint]], left, joint))

        for left in range(len(word) - 1):
            offer(left)
        while heap:
            _, left, joint = heapq.heappop(heap)
            right = after[left]
            # An offer is stale once either side has been merged with something else.
            if parts[left] is None or right >= len(parts) or parts[left] + parts[right] != joint:
                continue
            parts[left], parts[right] = joint, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            offer(left)
            offer(before[left])
        ids = []
        for part in filter(None, parts):
            ids += [self._id_of[part]] if part in self._id_of else self._raw(part)
        return ids

    def _raw(self, character: str) -> list[int]:
        return [self._bytes[b] for b in character.encode("utf-8", "replace")]

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        split = [_WORD.findall(self._prefix + t.replace(" ", _SPACE)) if t else [] for t in texts]
        if len(self._known) > 300_000:
            self._known.clear()
        by_length = defaultdict(list)
        for word in {w for words in split for w in words}.difference(self._known):
            by_length[len(word)].append(word)
        for length, words in by_length.items():
            if self._merges and length > LONG_WORD:
                self._known.update((word, self._merge_long(word)) for word in words)
            else:
                self._known.update(zip(words, (self._merge if self._merges else self._segment)(words), strict=True))
        return [list(chain.from_iterable(map(self._known.__getitem__, words))) for words in split]

    def decode(self, ids: list[int]) -> str:
        raw = b"".join(map(self._spelled.__getitem__, ids))
        return raw.decode("utf-8", "replace").removeprefix(self._prefix).replace(_SPACE, " ")


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``restored`` (whether decoding gives the text back) of every whole text.

    A null or empty text has no ids.  A text that itself has the mark U+2581
    comes back with spaces there.  Null and repeated ids pass through; other
    columns are ignored.
    """
    with open(model_file, "rb") as file:
        serialized = file.read()

    def make():
        model = PieceModel(serialized)

        def columns(texts: list[str]) -> tuple[list, list]:
            ids = model.encode_batch(texts)
            return ids, [model.decode(found) == text for text, found in zip(texts, ids, strict=True)]

        return columns

    return map_texts(docs, "doc_id", "text", make, "ids array<int>, restored boolean", batched=True)
