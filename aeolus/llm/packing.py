"""Pack token sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens.  Pieces wait in a window; the open sequence takes the waiting
piece whose demand has the largest dot product with the room still left, so a piece
that needs much of what is plentiful goes first.  When none fits whole, one is cut to
fill the gap.  Each task packs its own documents: the window bounds its memory, tokens
are never shuffled, and only a task's last sequences stay short.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolus.llm.text import read_documents

# Splits text before byte pairs are merged; belongs to the vocabulary file.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END = 0  # id that closes every document


class Vocabulary(NamedTuple):
    ranks: bytes           # lines of a base64 token and its rank
    added: dict[str, int]  # marks that are one token wherever a text holds them


def encoder(vocabulary: Vocabulary):
    """A function from text to token ids.  Texts are split at added tokens before byte pairs are merged."""
    import tiktoken
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
    ranks = {token: rank for token, rank in ranks.items() if rank not in vocabulary.added.values()}
    encoding = tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.added)
    return lambda text: encoding.encode(text, allowed_special="all")


class Packer:
    """Packs pieces of one task; ``add`` and ``finish`` yield (key, start, length, sequence, offset)."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss: int, window: int):
        self.limits = np.array([max_tokens, max_segments, max_loss], dtype=np.float64)
        self.window, self.sequence = window, 0
        self.keys, self.starts = [None] * window, np.zeros(window, dtype=np.int64)
        self.prompts = np.zeros(window, dtype=np.int64)      # tokens at the piece's start that bear no loss
        self.needs = np.full((window, 3), np.inf)            # tokens, segments, loss tokens; infinite in free slots
        self.free = list(range(window))
        self._open()

    def _open(self) -> None:
        self.room, self.offset = self.limits.copy(), 0

    def add(self, key, length: int, prompt: int = 0) -> Iterator[tuple]:
        """Let a document of ``length`` tokens wait, after making room; its first ``prompt`` tokens bear no loss."""
        start, most = 0, int(self.limits[0])
        while length - start > most:  # parts that fill a sequence need no search
            bare = max(0, min(prompt - start, most))
            part = most if most - bare <= self.limits[2] else bare + int(self.limits[2])
            yield key, start, part, self._alone(), 0
            start += part
        while not self.free:
            yield from self._fill()
        slot = self.free.pop()
        self.keys[slot], self.starts[slot] = key, start
        self._set(slot, length - start, max(0, prompt - start))

    def _set(self, slot: int, length: int, prompt: int) -> None:
        self.prompts[slot] = min(prompt, length)
        self.needs[slot] = length, 1, length - self.prompts[slot]

    def _alone(self) -> int:
        """Number of a sequence that one part fills; the open one keeps the last number."""
        self.sequence += 1
        return self.sequence

    def _take(self, slot: int, length: int) -> tuple:
        whole = length == self.needs[slot, 0]
        piece = (self.keys[slot], int(self.starts[slot]), length, 0, self.offset)
        bare = min(int(self.prompts[slot]), length)
        self.room -= (length, 1, length - bare)
        self.offset += length
        if whole:
            self.needs[slot] = np.inf
            self.keys[slot] = None
            self.free.append(slot)
        else:
            self.starts[slot] += length
            self._set(slot, int(self.needs[slot, 0]) - length, int(self.prompts[slot]) - bare)
        return piece

    def _fill(self) -> Iterator[tuple]:
        """Pack the open sequence until a limit is met or nothing waits."""
        pieces = []
        while len(self.free) < self.window and self.room[0] >= 1 and self.room[1] >= 1:
            fits = (self.needs <= self.room).all(axis=1)
            if fits.any():
                value = np.where(fits, np.where(fits[:, None], self.needs, 0) @ (self.room / self.limits ** 2), -1)
                slot = int(value.argmax())
                pieces.append(self._take(slot, int(self.needs[slot, 0])))
                continue
            allowed = np.where(np.isfinite(self.needs[:, 0]), np.minimum(self.prompts + self.room[2], self.room[0]), 0)
            slot = int(np.minimum(allowed, np.where(np.isfinite(self.needs[:, 0]), self.needs[:, 0], 0)).argmax())
            length = int(min(allowed[slot], self.needs[slot, 0]))
            if length < 1:
                break
            pieces.append(self._take(slot, length))
        number = self._alone()
        self._open()
        for key, start, length, _, offset in pieces:
            yield key, start, length, number, offset

    def finish(self) -> Iterator[tuple]:
        while len(self.free) < self.window:
            yield from self._fill()


def pack(docs: DataFrame, words: Vocabulary, max_tokens: int = 1024, max_segments: int = 128,
         max_loss: int | None = None, prompt: str | None = None, window: int = 256) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    A document's tokens are those of its ``text`` (null counts as empty) and a closing
    id 0, so every document has at least one.  With ``prompt``, the tokens of that column
    come first and bear no loss, as in instruction data.  Pieces of a document never
    overlap and cover it; sequence_id is unique in the result, offsets have no gaps.
    Rows that repeat a doc_id are packed each on its own.
    """
    limits = (max_tokens, max_segments, max_loss or max_tokens)
    if min(limits) < 1:
        raise ValueError("limits must be positive")
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(words), Packer(*limits, window)
        first = TaskContext.get().partitionId() << 40
        kinds, out = None, []

        def row(piece: tuple) -> tuple:
            (doc_id, ids), start, length, sequence, offset = piece
            return doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), first + sequence, offset

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(columns, [kinds, *[pa.int64()] * 6])], names=names)

        for rows in source:
            kinds = rows.schema.field(0).type
            for doc_id, text, before in zip(*(c.to_pylist() for c in rows.columns)):
                head = encode(before) if before else []
                ids = np.array(head + encode(text or "") + [END], dtype="<u4")
                out.extend(map(row, packer.add((doc_id, ids), len(ids), len(head))))
                if len(out) >= 10_000:
                    yield batch(out)
                    out = []
        out.extend(map(row, packer.finish()))
        if out:
            yield batch(out)

    before = F.col(prompt).cast("string") if prompt else F.lit(None).cast("string")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), before.alias("prompt")).mapInArrow(
        run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names[1:]))


def vocabulary(folder: str | None = None) -> Vocabulary:
    """The byte-pair vocabulary in ``folder`` (default: the environment's TOKENIZER_DIR), read once where the job starts."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as whole:
        return Vocabulary(ranks.read(), {token["content"]: token["id"] for token in json.load(whole)["added_tokens"]})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of at most 1,024 tokens."""
    return pack(read_documents(spark, tables_dir), vocabulary())
