"""Loading raw tables.

Tables live in one folder, one Parquet file (or folder) per table, named
``<table>.parquet``. Each is read under its declared schema: a column that is
missing or carries another type fails the load instead of turning into nulls.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.schema import RAW_SCHEMAS
from carelake.session import partitions_for, stored

LAYOUT = "{root}/{name}.parquet"


class SchemaMismatch(ValueError):
    """A delivered table lacks a declared column or types it differently."""


def table_path(root: str, name: str, layout: str = LAYOUT) -> str:
    return layout.format(root=root.rstrip("/"), name=name)


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Parquet timestamps written without a zone may surface as either type.
    ts = (T.TimestampType, T.TimestampNTZType)
    if isinstance(found, ts) and isinstance(declared, ts):
        return True
    ints = (T.IntegerType, T.LongType, T.ShortType, T.ByteType)
    return isinstance(found, ints) and isinstance(declared, T.LongType)


def load_table(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and return it with
    exactly the declared columns, in order and type. Extra columns are dropped;
    a missing or mistyped column raises :class:`SchemaMismatch`."""
    schema = schema or RAW_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif not _compatible(found[f.name], f.dataType):
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select([F.col(f.name) if found[f.name] == f.dataType
                      else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw(spark: SparkSession, root: str, name: str, layout: str = LAYOUT) -> DataFrame:
    """Read one raw table and check it against its declared schema, on every
    read: a table may be delivered anew under the same path."""
    return load_table(spark.read.parquet(table_path(root, name, layout)), name)


def check_files(spark: SparkSession, root: str, name: str, layout: str = LAYOUT) -> None:
    """Check every file of a table on its own. A reader takes the schema of a
    folder from one file and returns nulls for a column that another lacks."""
    files = spark.read.parquet(table_path(root, name, layout)).inputFiles()
    for path in files if len(files) > 1 else []:
        load_table(spark.read.parquet(path), name)


class ClinicData:
    """The clinic tables of one folder, read lazily.

    ``feed`` is the appointment change feed as delivered; ``current`` is the
    current state of each appointment (see
    :func:`carelake.operators.current.current_appointments`). A published,
    already repaired version can be supplied through ``overrides``.
    """

    def __init__(self, spark: SparkSession, root: str, layout: str = LAYOUT,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.layout = layout
        self._overrides = dict(overrides or {})

    def _get(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return read_raw(self.spark, self.root, name, self.layout)

    @cached_property
    def clinics(self) -> DataFrame:
        return self._get("clinics")

    @cached_property
    def staff(self) -> DataFrame:
        return self._get("staff")

    @cached_property
    def patients(self) -> DataFrame:
        return self._get("patients")

    @cached_property
    def statuses(self) -> DataFrame:
        return self._get("statuses")

    @cached_property
    def diagnosis_types(self) -> DataFrame:
        return self._get("diagnosis_types")

    @cached_property
    def cases(self) -> DataFrame:
        return self._get("cases")

    @cached_property
    def prescriptions(self) -> DataFrame:
        return self._get("prescriptions")

    @cached_property
    def feed(self) -> DataFrame:
        return self._get("appointments")

    @cached_property
    def current(self) -> DataFrame:
        if "current" in self._overrides:
            return self._overrides["current"]
        from carelake.operators.current import current_appointments
        return current_appointments(self.feed)

    def settled(self) -> ClinicData:
        """The same tables with the current appointments computed and stored, for
        jobs that use them several times: the feed is deduplicated once."""
        if "current" in self._overrides:
            return self
        from carelake.operators.current import current_appointments
        feed = self.feed.repartition(partitions_for(self.feed), "appointment_id")
        return ClinicData(self.spark, self.root, self.layout,
                          self._overrides | {"current": stored(current_appointments(feed), "current")})

    def table(self, name: str) -> DataFrame:
        return self.feed if name == "appointments" else getattr(self, name)


def append_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Add a batch to a table, matching columns by name. The batch must carry
    every column of the table; parents are loaded before children by the
    caller, so foreign-key checks see the parents."""
    missing = [c for c in existing.columns if c not in batch.columns]
    if missing:
        raise SchemaMismatch(f"batch lacks columns {missing}")
    return existing.unionByName(batch.select(*existing.columns))


def scan(data: ClinicData, table: str, limit: int | None = None) -> DataFrame:
    """Read a table back whole, or its first ``limit`` rows in key order."""
    df = data.table(table)
    if limit is None:
        return df
    return df.orderBy(df.columns[0]).limit(limit)
