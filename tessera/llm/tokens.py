"""Byte-pair encoding of whole texts with a public vocabulary file."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Tokens that stand for a whole piece of text wherever it occurs.
SPECIAL = {"<|endoftext|>": 50256}


def vocabulary_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def share_file(spark: SparkSession, path: str) -> str:
    """Send a file of the Spark driver to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


class Encoder:
    """Token ids by a file of base64 byte strings and ranks; a special token in a text gets its own id."""

    def __init__(self, ranks_file: str) -> None:
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)

    @classmethod
    def shared(cls, name: str) -> Encoder:
        """The encoder of a vocabulary sent by ``share_file``."""
        return cls(SparkFiles.get(name))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of a text in which special tokens are plain text."""
        return self._encoding.encode_ordinary(text)

    def token_bytes(self) -> list[bytes]:
        """What each id stands for, special tokens aside."""
        return [self._encoding.decode_single_token_bytes(i) for i in range(self._encoding.n_vocab - len(SPECIAL))]
