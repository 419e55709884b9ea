"""Secret scanning with an incremental ledger of text versions.

Every version of every document is addressed by the hash of its text. A ledger
on shared storage records which rule versions have scanned which text, and what
they found. A run scans only the pairs that the ledger lacks, once per distinct
text, and then joins the findings back to every document that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import read_table, stored, text_of
from carelake.llm.spans import count_of, listed, match_spans
from carelake.session import work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``minimum`` is the least length of capture group
    ``group``; raise ``version`` whenever the pattern or the minimum changes."""
    kind: str
    pattern: str
    minimum: int
    group: int = 0
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"

    def spans(self, text: Column) -> Column:
        return match_spans(text, self.pattern, lambda x: F.length(x["v"]) >= self.minimum, self.group)


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # A shorter run holds no match, so that the least length can stand in the pattern.
    Rule("hex", r"[0-9a-f]{32,}", 32),
)

LEDGER = "blob binary, rule string, spans array<struct<start:int,end:int>>"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``, empty before its first run."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Bring the ledger up to date with ``docs`` (doc_id, text) and return the findings.

    Returns one row per row of ``docs``: doc_id, blob (SHA-256 of the text) and
    spans, an array of structs (kind, start, end) in which kind is the position
    of the rule in ``rules``. Null texts count as empty, a null doc_id is an id
    like any other, and repeated rows stay repeated. A stopped run may be
    repeated: what it has recorded isn't scanned again."""
    spark = docs.sparkSession
    blob = F.unhex(F.sha2(text_of(), 256))
    paths = stored(docs.select("doc_id", blob.alias("blob")), "secret-paths")
    known = read_ledger(spark, ledger).select("blob", "rule")
    unseen = (paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
              .select("blob", "holder", F.explode(F.array(*[F.lit(r.key) for r in rules])).alias("rule"))
              .join(known, ["blob", "rule"], "left_anti")
              .groupBy("blob", "holder").agg(F.collect_set("rule").alias("rules")))
    texts = docs.select(F.col("doc_id").alias("id"), text_of().alias("text"), blob.alias("hash"))
    todo = texts.join(unseen, F.col("id").eqNullSafe(F.col("holder")) & (F.col("hash") == F.col("blob")))
    scanned = todo.select("blob", F.explode(F.array(*[
        F.when(F.array_contains("rules", r.key), F.struct(F.lit(r.key).alias("rule"), r.spans(F.col("text")).alias("spans")))
        for r in rules])).alias("found")).where("found is not null").select("blob", "found.*")
    scanned.write.mode("append").parquet(ledger)

    current = reduce(lambda a, b: a | b, [F.col("rule") == r.key for r in rules])
    number = reduce(lambda c, i: c.when(F.col("rule") == rules[i].key, i), range(1, len(rules)),
                    F.when(F.col("rule") == rules[0].key, 0))
    # A text can be recorded twice when a document is delivered twice: sets drop the repeats.
    found = stored(read_ledger(spark, ledger).where(current & (F.size("spans") > 0))
                   .select("blob", F.explode("spans").alias("s"), number.alias("kind"))
                   .groupBy("blob").agg(F.collect_set(F.struct("kind", "s.start", "s.end")).alias("spans")),
                   "secret-findings")
    none = F.array().cast(found.schema["spans"].dataType)
    return paths.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document of ``<folder>/documents.parquet``: counts by
    kind, the spans as text, and a hash of it to compare runs by. Without a
    ``ledger`` the run starts a new one on the shared folder."""
    docs = read_table(spark, folder, "documents", "doc_id", "text")
    found = scan_versions(docs, ledger or work_dir(spark, "secret-ledger"))
    text = listed(F.col("spans"), ("start", "kind", "end"), F.array(*[F.lit(r.kind) for r in RULES]))
    count = [count_of(F.col("spans"), i).alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return found.select("doc_id", *count, text.alias("spans")).select(
        "doc_id", *[f"n_{r.kind}" for r in RULES], F.sha2("spans", 256).alias("base_sha256"), "spans")
