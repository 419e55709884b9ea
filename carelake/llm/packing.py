"""Best-fit packing of documents into training sequences, in bulk-synchronous rounds.

Lengths are whole numbers up to the capacity, so that a sorted list of documents or
of gaps is a short list of runs: equal lengths with a count. Each round takes the
longest unplaced run and sweeps the sorted gaps for its successor, the smallest gap
it fits in. Where more documents want a gap than there are gaps of that size, rank
decides; the gaps shrink and the rest goes to the next round. The result is that of
placing every document on its own, longest first, into the tightest gap.

The rounds work on at most one run per length. Which document is which is settled
in Spark: each gets its rank among the documents of its length, and the rank leads
it to its sequence and place. Tasks number the documents as they write them, and a
small table of what other tasks wrote turns numbers into ranks, so that token ids
are never shuffled.
"""

from __future__ import annotations

import base64
import bisect
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored, text_of

CAPACITY, END = 1024, 2
#: Bytes of ids that a task holds before it hands them on.
HELD = 4_000_000
#: Writing tasks up to which the table of ranks goes to all tasks: 8 KB for each, 64 MB in
#: all. A larger one is joined by a shuffle.
SMALL = 8_000
#: How the vocabulary splits text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The vocabulary of a file with a token and its rank on each line."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=SPECIAL)


def cut(n: int, capacity: int) -> Iterator[tuple[int, int, int]]:
    """Pieces (number, start, length) of n tokens: all full but the first."""
    start, length, piece = 0, (n - 1) % capacity + 1, 0
    while start < n:
        yield piece, start, length
        start, length, piece = start + length, capacity, piece + 1


def token_pieces(docs: DataFrame, ranks: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Cuts ``docs`` (doc_id, text) into pieces of at most ``capacity`` tokens, each
    document closed by token ``end``. Returns doc_id, piece, start, length and ids, the
    piece's token ids as little-endian unsigned 32-bit numbers; and task and number, which
    count the pieces of one length within the task that made them. A null text counts as
    empty and is one piece that holds only ``end``."""
    with open(ranks, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    columns = ["doc_id", "piece", "start", "length", "ids", "task", "number"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, task = encoder(vocabulary.value), TaskContext.get().partitionId()
        closing = np.array([end], "<u4").tobytes()
        seen, rows, held = [0] * (capacity + 1), [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + closing
                for piece, start, n in cut(len(ids) // 4, capacity):
                    rows.append((doc, piece, start, n, ids[4 * start:4 * (start + n)], task, seen[n]))
                    seen[n] += 1
                held += len(ids)
                if held > HELD:
                    yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids binary, task int, number long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places runs of documents. ``counts`` gives the documents of each length.

    Returns moves (length, first, last, sequence, each, offset): documents of that
    length with ranks from ``first`` up to before ``last`` go, ``each`` to a sequence,
    into the sequences from ``sequence`` on, starting at ``offset``."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of sequences (first, number)
    sizes: list[int] = []  # of the gaps, in order
    moves, opened = [], 0

    def free(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                bisect.insort(sizes, size)
            gaps.setdefault(size, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            i = bisect.bisect_left(sizes, length)
            if i < len(sizes):
                size = sizes[i]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[i]
            else:
                size, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            each = size // length
            full = min(number, left // each)
            if full:
                moves.append((length, rank, rank + full * each, first, each, capacity - size))
                free(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < number:
                if left and left < each:
                    moves.append((length, rank, rank + left, first + full, left, capacity - size))
                    free(size - left * length, first + full, 1)
                    full, left = full + 1, 0
                free(size, first + full, number - full)
    return moves


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to stored ``pieces`` as token_pieces() makes them.
    Repeated rows are packed each time; an empty table stays empty."""
    spark = pieces.sparkSession
    own = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    earlier = stored(own.select("task", "length", "n", before.alias("before")), "length-ranks")
    counts = {r["length"]: r["n"] for r in earlier.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # a row per length
    moves = spark.createDataFrame(best_fit(counts, capacity),
                                  "length long, _first long, _last long, _sequence long, _each long, _offset long")

    def by_length(group: pd.DataFrame) -> pd.DataFrame:
        ranks = np.zeros(capacity + 1, np.int64)
        ranks[group["length"]] = group["before"]
        return pd.DataFrame({"task": group["task"][:1], "before": [ranks]})

    firsts = stored(earlier.groupBy("task").applyInPandas(by_length, "task int, before array<long>"), "first-ranks")
    small = firsts.count() <= SMALL
    placed = (pieces.join(F.broadcast(firsts) if small else firsts, "task")
              .withColumn("rank", F.col("number") + F.col("before")[F.col("length").cast("int")])
              .join(F.broadcast(moves), "length").where("rank >= _first and rank < _last"))
    return placed.select(
        "doc_id", "piece", "start", "length", "ids",
        F.expr("_sequence + (rank - _first) div _each").alias("sequence_id"),
        F.expr("_offset + (rank - _first) % _each * length").alias("offset"))


def pack_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Tokenizes ``docs`` (doc_id, text) with the vocabulary in file ``ranks`` and packs them.
    A sequence is the ids of its pieces, joined in order of their offsets."""
    return pack(stored(token_pieces(docs, ranks), "token-pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``<folder>/documents.parquet``, packed, with a
    checksum in place of the ids. The vocabulary is read from the folder that TOKENIZER_DIR names."""
    packed = pack_documents(read_table(spark, folder, "documents", "doc_id", "text"), default_ranks())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
