"""Exact token counts of whole documents under a byte-level BPE vocabulary.

A huge document is cut into chunks that overlap, so that many tasks share it. The
vocabulary splits text into words by a pattern that reads from left to right and looks
only a few characters ahead. So the first chunk's words are the document's, but for
those near its end; and once a word of the next chunk starts where one of the first
does, all that follow are the document's words too. Counts are spliced at such common
starts. Where two chunks have none in their overlap, as in a long run of letters, the
document goes again with wider overlaps, in the end as a single chunk.

Texts of up to a chunk are counted in one go, by a second library that reads the same
vocabulary three times as fast but does not tell where words start.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.common import read_table, stored, text_of
from carelake.llm.packing import SPLIT

#: Characters from one chunk's start to the next, and those that two chunks share.
CHUNK, OVERLAP = 32_768, 2_048
#: How vocabulary files write bytes: visible Latin-1 characters as they are, the others from U+0100 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {chr(b): bytes([b]) for b in VISIBLE} | {
    chr(256 + i): bytes([b]) for i, b in enumerate(sorted(set(range(256)).difference(VISIBLE)))}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=1)
def with_offsets(vocabulary: bytes) -> tuple[Tokenizer, int]:
    """A tokenizer that tells where words start, and how long its longest special string is."""
    tokenizer = Tokenizer.from_buffer(vocabulary)
    return tokenizer, max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)


@lru_cache(maxsize=1)
def fast(vocabulary: bytes) -> tiktoken.Encoding:
    """The same vocabulary for the faster library. Raises ValueError unless it is a byte-level
    BPE that splits texts by the usual pattern and changes nothing before."""
    content = json.loads(vocabulary)
    how, model = content["pre_tokenizer"] or {}, content["model"]
    if (how.get("type"), how.get("use_regex"), how.get("add_prefix_space"), content["normalizer"], model["type"]) != (
            "ByteLevel", True, False, None, "BPE"):
        raise ValueError("not a plain byte-level BPE vocabulary")
    ranks = {b: i for i, b in enumerate(BYTES.values())}
    for i, merge in enumerate(model["merges"]):
        both = merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)
        ranks.setdefault(b"".join(map(BYTES.__getitem__, both)), 256 + i)
    special = {t["content"]: 256 + len(model["merges"]) + i for i, t in enumerate(content["added_tokens"])}
    return tiktoken.Encoding("counts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _broadcast(spark: SparkSession, path: str):
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _short(vocabulary) -> Column:
    @F.pandas_udf("long")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = fast(vocabulary.value)
        for texts in batches:
            yield pd.Series([len(encoding.encode_to_numpy(t, allowed_special="all")) for t in texts], dtype="int64")

    return run("text")


def word_starts(tokenizer: Tokenizer, text: str) -> tuple[int, list[tuple[int, int]]]:
    """The number of tokens of a text, and where its words start, each with the number
    of tokens before it."""
    encoded = tokenizer.encode(text, add_special_tokens=False)
    words, offsets = encoded.word_ids, encoded.offsets
    return len(words), [(offsets[i][0], i) for i in range(len(words)) if not i or words[i] != words[i - 1]]


def _chunks(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cuts ``texts`` (digest, text) into chunks (digest, number, last, text), each once for equal texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                for start in range(0, len(text), chunk):
                    last = start + chunk + overlap >= len(text)
                    yield pd.DataFrame({"digest": [digest], "number": [start // chunk], "last": [last],
                                        "text": [text[start:start + chunk + overlap]]})
                    if last:
                        break

    return texts.mapInPandas(run, "digest string, number long, last boolean, text string").dropDuplicates(
        ["digest", "number"])


def _spliced(texts: DataFrame, vocabulary, chunk: int, overlap: int) -> DataFrame:
    """Counts ``texts`` (digest, text) by chunks: digest and n_tokens, null where two
    chunks have no word start in common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, special = with_offsets(vocabulary.value)
        ahead = 2 + special  # so much of the text behind a word can decide where it ends
        for batch in batches:
            rows = []
            for digest, number, last, text in zip(batch["digest"], batch["number"], batch["last"], batch["text"]):
                n, starts = word_starts(tokenizer, text)
                rows.append((digest, number, last, n, {at: i for at, i in starts if at < overlap} if number else {},
                             {} if last else {at - chunk: i for at, i in starts if chunk <= at < len(text) - ahead}))
            yield pd.DataFrame(rows, columns=["digest", "number", "last", "n", "head", "tail"])

    counted = stored(_chunks(texts, chunk, overlap).mapInPandas(
        run, "digest string, number long, last boolean, n long, head map<int,long>, tail map<int,long>"), "token-chunks")
    after = counted.select("digest", (F.col("number") - 1).alias("number"), F.col("head").alias("next"))
    at = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    # A chunk's own tokens start where its splice with the one before ends.
    joined = counted.where("not last").join(after, ["digest", "number"]).withColumn("at", at).select(
        "digest", (F.element_at("tail", F.col("at")) - F.element_at("next", F.col("at"))).alias("n"))
    parts = joined.unionByName(counted.where("last").select("digest", "n"))
    return parts.groupBy("digest").agg(F.when(F.count("n") == F.count("*"), F.sum("n")).alias("n_tokens"))


def huge_counts(texts: DataFrame, vocabulary, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The tokens of ``texts`` (digest, text), once per digest: digest and n_tokens."""
    done, left = [], texts
    while True:
        counted = stored(_spliced(left, vocabulary, chunk, overlap), "token-splices")
        done.append(counted.where("n_tokens is not null"))
        failed = counted.where("n_tokens is null").select("digest")
        if failed.isEmpty():
            break
        left = left.join(failed, "digest", "left_semi")
        overlap *= 8
        chunk = max(chunk, overlap)
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def count_tokens(docs: DataFrame, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Counts the tokens of ``docs`` (doc_id, text) as the tokenizers library does with the
    vocabulary in file ``path``: no tokens are added, nothing is cut off, and special
    strings in a text count as one token.

    Returns doc_id, n_bytes (of the text in UTF-8) and n_tokens, a row for each row of
    ``docs``. A null text counts as empty and has no tokens; a null doc_id stays null;
    equal huge texts are counted once. Other columns of ``docs`` are left out."""
    vocabulary = _broadcast(docs.sparkSession, path)
    rows = docs.select("doc_id", text_of().alias("text")).withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = rows.where(F.length("text") > chunk).withColumn("digest", F.sha2("text", 256))
    counts = huge_counts(huge.select("digest", "text"), vocabulary, chunk, overlap)
    return rows.where(F.length("text") <= chunk).select("doc_id", "n_bytes", _short(vocabulary).alias("n_tokens")).unionByName(
        huge.select("doc_id", "n_bytes", "digest").join(counts, "digest").drop("digest"))


def document_token_counts(spark: SparkSession, folder: str, most: int = 1024) -> DataFrame:
    """Token counts of all documents of ``<folder>/documents.parquet``, and whether they
    exceed ``most``. The vocabulary is read from the folder that TOKENIZER_DIR names."""
    counts = count_tokens(read_table(spark, folder, "documents", "doc_id", "text"), default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > most)
