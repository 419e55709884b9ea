"""Exact deduplication that shuffles only rows which may have a copy.

A first pass hashes every text into a Bloom filter that marks the positions hit
more than once. A second pass looks each text up: one that misses a marked
position is unique and passes straight through; the rest are grouped by the
SHA-256 of their text, so that a false alarm costs a little shuffle and never
changes the result.

The filter is made of blocks of 32,768 bits. A text picks its block and two
positions in it, so that one small join row serves both look-ups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import BLANKS, read_table, stored, text_of

BLOCK_BITS = 32_768
#: Filter bits per row, and the most blocks a filter has (4 KB each). Past that
#: bound, which is what a broadcast may cost, the filter lets more rows through.
BITS_PER_ROW, MOST_BLOCKS = 16, 32_768


def text_key() -> Column:
    """SHA-256 of the text in UTF-8, with each run of white space as one space."""
    return F.sha2(F.regexp_replace(text_of(), BLANKS, " "), 256)


def _addressed(rows: DataFrame, blocks: int) -> DataFrame:
    """Adds the filter block and the two positions of column ``_key``."""
    h = F.xxhash64("_key")
    return (rows.withColumn("_block", F.pmod(F.xxhash64(h), F.lit(blocks)).cast("int"))
            .withColumn("_p1", h.bitwiseAND(F.lit(BLOCK_BITS - 1)))
            .withColumn("_p2", F.shiftright(h, 15).bitwiseAND(F.lit(BLOCK_BITS - 1))))


def _is_set(position: str) -> Column:
    return F.expr(f"(cast(conv(hex(substring(_bits, cast({position} div 8 as int) + 1, 1)), 16, 10) as int)"
                  f" >> cast({position} % 8 as int)) & 1 = 1")


def with_possible_repeats(rows: DataFrame) -> DataFrame:
    """Adds ``_maybe``: false only where no other row has the same ``_key``."""
    blocks = min(MOST_BLOCKS, rows.count() * BITS_PER_ROW // BLOCK_BITS + 1)
    hit = _addressed(rows.select("_key"), blocks).select("_block", F.explode(F.array("_p1", "_p2")).alias("p"))
    marked = stored(hit.groupBy("_block", "p").count().where("count > 1").groupBy("_block")
                    .agg(F.expr("bitmap_construct_agg(p)").alias("_bits")), "repeat-filter")
    return (_addressed(rows, blocks).join(F.broadcast(marked), "_block", "left")
            .withColumn("_maybe", F.coalesce(_is_set("_p1") & _is_set("_p2"), F.lit(False)))
            .drop("_block", "_p1", "_p2", "_bits"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each row of ``docs`` (doc_id, text) is in.

    Returns doc_id, keep_id (the smallest doc_id of the group), group_size, kept
    and text_sha256. A null text equals an empty one; a null doc_id stays only
    in a group without any other; repeated rows count each time."""
    rows = with_possible_repeats(stored(docs.select("doc_id", text_key().alias("_key")), "text-keys"))
    alone, shared = rows.where("not _maybe"), rows.where("_maybe")
    groups = stored(shared.groupBy("_key").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                    "copy-groups")
    every = (alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "_key")
             .unionByName(shared.join(groups, "_key").select("doc_id", "keep_id", "group_size", "_key")))
    return every.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        F.col("_key").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, the one with the smallest
    doc_id. Rows without a possible copy are never shuffled. All columns stay."""
    rows = with_possible_repeats(docs.select(F.struct("*").alias("row"), text_key().alias("_key")))
    shared = rows.where("_maybe")
    first = shared.groupBy(F.col("_key").alias("_k")).agg(F.min("row.doc_id").alias("_first"))
    # Joined on the id as well, so that a text with very many copies is no hot key.
    held = shared.join(first, (F.col("_key") == F.col("_k")) & F.col("row.doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return rows.where("not _maybe").unionByName(held.dropDuplicates(["_key"])).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The copy group of every document of ``<folder>/documents.parquet``."""
    return copy_groups(read_table(spark, folder, "documents", "doc_id", "text"))
