"""Near-duplicate detection: SimHash fingerprints at most two bits apart, found by Golay codes.

A 64-bit fingerprint has three segments. Of two fingerprints that differ in at most
two bits, at least one segment is equal. Another, with at most two differing bits,
is read as a word of the binary Golay code: every 23-bit word lies within three bits
of exactly one codeword, and two words two bits apart always share one of the
codewords that they or their neighbours one bit away decode to, mostly six. An equal
segment and a shared codeword of the next make a key.

Fingerprints that share a key are verified exactly: two are at most two bits apart
if and only if some 64-bit value is at most one bit from both. Grouping by such
values never makes more than 65 rows meet, and links a large group of copies by a
number of edges in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored
from carelake.llm.components import connected

SEED, SHINGLE = 42, 3
#: Lowest bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which generates the binary Golay code.
GENERATOR = 0b110001110101
CHUNK = 100_000


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    ends, n = np.zeros(64, np.int64), max(len(words) - shingle + 1, min(1, len(words)))
    for start in range(0, n, CHUNK):
        part = words[start:min(start + CHUNK, n) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        ends += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ends > n, bitorder="little").view("<u8")[0])


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and the error that each syndrome stands for."""
    check = np.zeros(4096, np.int64)
    for m in range(4096):
        rest = m << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GENERATOR << bit - 11
        check[m] = rest
    error = np.zeros(2048, np.int64)
    for n in range(4):
        for bits in combinations(range(23), n):
            e = sum(1 << b for b in bits)
            error[check[e >> 11] ^ e & 2047] = e
    return check, error


def codewords(words: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word."""
    check, error = tables
    return (words ^ error[check[words >> 11] ^ (words & 2047)]) >> 11


def golay_keys(prints: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Every key of each fingerprint, as (position of the fingerprint, key)."""
    flips = np.array([0, *(1 << i for i in range(23))], np.int64)
    parts = [(prints >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    at, keys = [], []
    for i, equal in enumerate(parts):
        near = np.sort(codewords(parts[(i + 1) % 3][:, None] ^ flips, tables), axis=1)
        row, column = np.nonzero(np.diff(near, axis=1, prepend=-1))
        at.append(row)
        keys.append(i << 40 | equal[row] << 12 | near[row, column])
    return np.concatenate(at), np.concatenate(keys)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number, for each row of ``docs``."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).astype(np.int64))

    return docs.select("doc_id", run("text").alias("print"))


def linked(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints (print) at most two bits apart."""
    tables = _golay()

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["print"].to_numpy()
            at, key = golay_keys(own.astype(np.uint64), tables)
            yield pd.DataFrame({"key": key, "print": own[at]})

    keyed = stored(prints.mapInPandas(keys, "key long, print long"), "golay-keys")
    shared = keyed.groupBy("key").agg(F.min("print").alias("a"), F.max("print").alias("b")).where("a < b").select("key")
    near = keyed.join(shared, "key", "left_semi").select("print").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(63)], F.lit(-(1 << 63)))
    middles = near.select("print", F.explode(flips).alias("flip")).select(
        F.col("print").bitwiseXOR(F.col("flip")).alias("middle"), "print")
    return (middles.groupBy("middle").agg(F.sort_array(F.collect_list("print")).alias("p")).where("size(p) > 1")
            .select(F.explode(F.slice("p", 2, 64)).alias("a"), F.col("p")[0].alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Groups ``docs`` (doc_id, text) whose fingerprints are linked by steps of at most two bits.

    Returns one row per row of ``docs``: doc_id, print and component_id, the
    smallest doc_id of its group. A null text counts as empty; texts without words
    have fingerprint 0 and are linked like any other."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(linked(first.select("print")))
    rooted = first.join(roots.select(F.col("node").alias("print"), "root"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = stored(rooted.join(smallest, "root").select("print", "component_id"), "fingerprint-groups")
    return prints.join(groups, "print").select("doc_id", "print", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``<folder>/documents.parquet``, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest
    doc_id. All columns stay. Null ids come last. Where rows share the smallest doc_id, the
    smallest hash of the text decides; rows equal in both stay together."""
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", F.xxhash64("text").alias("hash"))
    found = near_duplicates(docs.select(row.alias("doc_id"), "text"))
    gone = found.where("doc_id > component_id").select(F.col("doc_id").alias("gone")).distinct()
    return docs.select(F.struct("*").alias("row"), row.alias("key")).join(gone, F.col("key") == F.col("gone"), "left_anti").select("row.*")
