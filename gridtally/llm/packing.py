"""Packing documents into token sequences of a fixed length.

Each partition packs its documents as they come, with a fixed number of open sequences.  A
document's remainder goes into the open sequence that it fills best.  When it fits none, the
fullest is filled up with the head of it and emitted.  What each partition leaves is joined:
within the partition by cutting, between partitions whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridtally.session import materialize
from gridtally.sources.landed import table_path

#: The split rule of the byte-level vocabulary, in its possessive form.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SPACE_BESIDE_SPACE = re.compile(r" \s|\s ")
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class CachedTokens(dict):
    """Little-endian 32-bit token ids of `` word`` by word, encoded once while it stays cached."""

    def __init__(self, encode, most: int = 400_000):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        ids = np.array(self.encode(" " + word), "<u4").tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids


class DocumentTokenizer:
    """Token ids of the byte-level vocabulary ``byte_bpe_50k`` in ``folder``.

    A single space between other characters always starts a token, so such texts are encoded
    word by word from a cache.  Texts that hold a special token's own string go to the tokenizer
    file itself, which knows them.
    """

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encode = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words = CachedTokens(self.encode)
        self.full = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.special = [token.content for token in self.full.get_added_tokens_decoder().values()]

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.special):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, "<u4")
        if SPACE_BESIDE_SPACE.search(text):
            return np.array(self.encode(text), "<u4")
        first, *rest = text.split(" ")
        head = np.array(self.encode(first), "<u4").tobytes()
        return np.frombuffer(head + b"".join(map(self.words.__getitem__, rest)), "<u4")


class OpenSequences:
    """Bounded-space packing: at most ``most`` sequences are open at a time.

    ``emitted`` gathers pieces (row, start, ids, doc_tokens, sequence, offset).
    """

    def __init__(self, size: int, most: int, first_id: int):
        self.size, self.most, self.next_id = size, most, first_id
        self.open: list[tuple[int, list]] = []
        self.emitted: list[tuple] = []

    def add(self, row: object, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            self._emit([(row, start, ids[start : start + self.size], len(ids))])
        if whole < len(ids):
            self._place((row, whole, ids[whole:], len(ids)))

    def _place(self, piece: tuple) -> None:
        row, start, ids, total = piece
        fits = [(used, i) for i, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if fits:
            used, i = max(fits)
        elif len(self.open) < self.most:
            used, i = 0, len(self.open)
            self.open.append((0, []))
        else:
            used, i = max((used, i) for i, (used, _) in enumerate(self.open))
            room = self.size - used
            self._emit([*self.open.pop(i)[1], (row, start, ids[:room], total)])
            return self._place((row, start + room, ids[room:], total))
        pieces = self.open[i][1]
        pieces.append((row, start, ids, total))
        self.open[i] = (used + len(ids), pieces)
        if used + len(ids) == self.size:
            self._emit(self.open.pop(i)[1])

    def close(self) -> None:
        """Join what is open by cutting, so that at most one sequence stays short."""
        left = [pieces for _, pieces in sorted(self.open, key=lambda x: -x[0])]
        self.open, self.most = [], 1
        for pieces in left:
            for piece in pieces:
                self._place(piece)
        for _, pieces in self.open:
            self._emit(pieces)

    def _emit(self, pieces: list) -> None:
        offset = 0
        for row, start, ids, total in pieces:
            self.emitted.append((row, start, len(ids), crc32(np.ascontiguousarray(ids)), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1


def _merge_short(size: int, group: pd.DataFrame) -> pd.DataFrame:
    """Join short sequences whole, longest first, each into the fullest that has room."""
    used = group.groupby("sequence_id")["length"].sum().sort_values(ascending=False, kind="stable")
    merged: list[list[int]] = []
    moved = {}
    for sequence, length in used.items():
        fits = [m for m in merged if m[1] + length <= size]
        target = max(fits, key=lambda m: m[1]) if fits else [sequence, 0]
        if not fits:
            merged.append(target)
        moved[sequence] = (target[0], target[1])
        target[1] += length
    group["offset"] += group["sequence_id"].map(lambda s: moved[s][1])
    group["sequence_id"] = group["sequence_id"].map(lambda s: moved[s][0])
    return group


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id: str = "doc_id", text: str = "text", size: int = 1024, open_sequences: int = 32, end_id: int = 0) -> DataFrame:
    """One row per piece of a document: where it comes from and where in which sequence it lies.

    A document is its token ids and then ``end_id``; a null or empty text is ``end_id`` alone.
    Every id lies in exactly one piece, and no sequence exceeds ``size``.  Repeated rows are
    packed again under the same id.  An empty table gives no pieces.  Other columns of ``docs``
    are not looked at.  ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = dict(rows.dtypes)["id"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = DocumentTokenizer(folder)
        packer = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        names = ["id", *(field.split()[0] for field in PIECE.split(", "))]

        def done() -> pd.DataFrame:
            pieces, packer.emitted = packer.emitted, []
            return pd.DataFrame(pieces, columns=names)

        for batch in batches:
            for row, whole in zip(batch["id"].astype(object), batch["text"], strict=True):
                packer.add(row, np.append(tokenizer.ids(whole or ""), np.array([end_id], "<u4")))
            yield done()
        packer.close()
        yield done()

    packed = materialize(rows.mapInPandas(pack, f"id {kind}, {PIECE}"), "packed")
    short = packed.groupBy("sequence_id").agg(F.sum("length").alias("used")).where(F.col("used") < size).select("sequence_id")
    full = packed.join(short, "sequence_id", "left_anti").select(packed.columns)
    # Each partition leaves one short sequence at most: those of 64 neighbours are joined at a time.
    neighbours = F.shiftright(F.shiftright("sequence_id", 40), 6)
    merged = (
        packed.join(short, "sequence_id", "left_semi").select(packed.columns)
        .groupBy(neighbours).applyInPandas(lambda group: _merge_short(size, group), packed.schema)
    )
    return full.unionByName(merged).withColumnRenamed("id", id)


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")))
