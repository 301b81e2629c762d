"""Readers for the dialer, back-office and report tables.

``Tables`` is the one interface the jobs use: ``tables.table(name)`` gives a
DataFrame with the declared schema of that table. Two implementations:

* ``ParquetTables``  one parquet file or folder per table under a base path;
* ``JdbcTables``     tables of a relational database, read in parallel slices
  of a numeric key.

Both check the stored schema before anything runs: a missing column or a
column of another type raises ``SchemaMismatch``. The check looks at metadata
only (parquet footers, the JDBC result-set description), no rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from leadsync import schemas


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found:
            problems.append(f"missing column {f.name}")
        elif found[f.name] != f.dataType:
            problems.append(f"column {f.name} is {found[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def conform(name: str, df: DataFrame, declared: T.StructType) -> DataFrame:
    """Check ``df`` against ``declared`` and select the declared columns in order."""
    check_schema(name, df.schema, declared)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """A set of named input tables with declared schemas."""

    declared: dict[str, T.StructType] = schemas.ALL_TABLES

    def table(self, name: str) -> DataFrame:
        raise NotImplementedError

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)


@dataclass
class ParquetTables(Tables):
    """Tables stored as ``{base}/{name}.parquet`` (a file or a folder of files)."""

    spark: SparkSession
    base: str
    paths: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.base.rstrip('/')}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        declared = self.declared[name]
        df = self.spark.read.parquet(self.path(name))
        return conform(name, df, declared)


@dataclass
class FrameTables(Tables):
    """Tables given as DataFrames, e.g. rows landed by a stream."""

    frames: dict[str, DataFrame]
    fallback: Tables | None = None

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return conform(name, self.frames[name], self.declared[name])
        if self.fallback is None:
            raise KeyError(name)
        return self.fallback.table(name)


@dataclass
class SplitTables(Tables):
    """Tables that lie in several places: each table's own source, and one for all others."""

    sources: dict[str, Tables]
    fallback: Tables | None = None

    def table(self, name: str) -> DataFrame:
        source = self.sources.get(name, self.fallback)
        if source is None:
            raise KeyError(name)
        return source.table(name)


@dataclass
class JdbcSlice:
    """How to split a JDBC read: a numeric column and its value range."""

    column: str
    lower: int
    upper: int
    partitions: int


@dataclass
class JdbcTables(Tables):
    """Tables read over JDBC.

    ``names`` maps our table names to the database's table names (or to a
    parenthesised sub-query with an alias, for a source-side filter);
    ``columns`` maps our column names to the database's, per table.
    ``slices`` splits large tables into parallel range reads on a key, so no
    single task pulls a whole table.
    """

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict)
    names: dict[str, str] = field(default_factory=dict)
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    slices: dict[str, JdbcSlice] = field(default_factory=dict)
    fetch_size: int = 10_000

    def table(self, name: str) -> DataFrame:
        declared = self.declared[name]
        reader = self.spark.read.format("jdbc").option("url", self.url).option("dbtable", self.names.get(name, name))
        reader = reader.option("fetchsize", str(self.fetch_size))
        for key, value in self.properties.items():
            reader = reader.option(key, value)
        part = self.slices.get(name)
        if part is not None:
            reader = (
                reader.option("partitionColumn", part.column)
                .option("lowerBound", str(part.lower))
                .option("upperBound", str(part.upper))
                .option("numPartitions", str(part.partitions))
            )
        df = reader.load()
        renames = self.columns.get(name, {})
        if renames:
            df = df.select(*[df[src].alias(ours) for ours, src in renames.items()])
        # Column names of a database may come back upper-cased.
        lower = {c.lower(): c for c in df.columns}
        wanted = [f.name for f in declared.fields]
        df = df.select(*[df[lower[w.lower()]].alias(w) for w in wanted if w.lower() in lower])
        df = _widen_jdbc_types(df, declared)
        return conform(name, df, declared)


def _widen_jdbc_types(df: DataFrame, declared: T.StructType) -> DataFrame:
    """JDBC drivers report decimals for integer keys and LTZ for naive times.

    Casts that lose nothing (integral decimals to long or int, timestamps to
    naive timestamps, varchar to string) are applied; anything else is left
    for the schema check to reject.
    """
    out = []
    found = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        have = found.get(f.name)
        if have is None:
            continue
        if have == f.dataType:
            out.append(df[f.name])
        elif isinstance(have, T.DecimalType) and have.scale == 0 and isinstance(f.dataType, (T.LongType, T.IntegerType)):
            out.append(df[f.name].cast(f.dataType).alias(f.name))
        elif isinstance(have, (T.IntegerType, T.ShortType)) and isinstance(f.dataType, T.LongType):
            out.append(df[f.name].cast(f.dataType).alias(f.name))
        elif isinstance(have, T.TimestampType) and isinstance(f.dataType, T.TimestampNTZType):
            out.append(df[f.name].cast(f.dataType).alias(f.name))
        else:
            out.append(df[f.name])
    return df.select(*out)
