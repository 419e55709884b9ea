"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import work_dir

#: The characters that separate words: space, tab, line feed, vertical tab,
#: form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Only the named columns of ``<folder>/<name>.parquet``, so that extra
    columns can't clash with those a job adds."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back. Later steps reuse
    the rows instead of recomputing them, and a lost executor loses none."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def remainder_of_id(column: str, divisor: int) -> Column:
    """A split of the rows that depends on nothing but their id."""
    return F.pmod(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(divisor))
