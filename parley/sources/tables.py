"""Typed access to the chat tables as one bundle, and writing bundles back.

Tables are Parquet files or folders named ``<table>.parquet`` under one root.
Reading checks each declared column against the file's own schema (a footer
read, no data scan) and fails with the table named when a column is missing or
holds a type that cannot be read as declared. Nothing is filtered or repaired:
nulls, invalid enum text, repeated rows and dangling references pass through.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import ALL_TABLES, CHAT_TABLES, SCHEMAS
from .clustering import clustered

# Physical types accepted for each declared type.
_COMPATIBLE: dict[type, tuple[type, ...]] = {
    T.StringType: (T.StringType, T.VarcharType, T.CharType),
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}

# Sort order of the files each table is written with, so Parquet min/max
# statistics can skip row groups for the common lookups (channel timelines,
# membership checks, invitation screens).
WRITE_ORDER: dict[str, tuple[str, ...]] = {
    "users": ("user_id",),
    "profiles": ("user_id",),
    "workspaces": ("workspace_id",),
    "workspace_memberships": ("workspace_id", "user_id"),
    "workspace_invitations": ("workspace_id", "invitee_email"),
    "channels": ("workspace_id", "channel_id"),
    "channel_memberships": ("channel_id", "user_id"),
    "channel_invitations": ("channel_id", "invitee_id"),
    "messages": ("channel_id", "posted_at"),
}

# Columns that lookups of a table start from, where one sort order can't serve them all.
LOOKUP_COLUMNS: dict[str, tuple[str, ...]] = {
    "messages": ("channel_id", "sender_id", "posted_at"),
}

# Columns looked up by equality that the sort order does not cluster: written
# with Parquet Bloom filters so a point lookup can skip row groups.
BLOOM_COLUMNS: dict[str, tuple[str, ...]] = {
    "users": ("email", "username"),
    "messages": ("sender_id", "message_id"),
    "channel_memberships": ("user_id",),
    "workspace_memberships": ("user_id",),
}


class SchemaMismatch(ValueError):
    """A table file lacks a declared column or holds it with an unreadable type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared column names and types."""
    declared = SCHEMAS[name]
    raw = spark.read.parquet(table_path(root, name))
    found = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"table {name}: missing column {field.name}")
        actual = found[field.name]
        if not isinstance(actual, _COMPATIBLE[type(field.dataType)]):
            raise SchemaMismatch(
                f"table {name}: column {field.name} has type {actual.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        c = F.col(field.name)
        if isinstance(actual, T.TimestampNTZType):
            c = ntz_as_utc(field.name)
        elif type(actual) is not type(field.dataType):
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return raw.select(*cols)


def ntz_as_utc(name: str):
    """A wall-clock time without zone, read as a UTC instant."""
    return F.concat(F.col(name).cast("string"), F.lit("Z")).cast("timestamp")


class Tables:
    """The chat tables and request logs as one immutable bundle.

    Tables load lazily on first access, so a job touching three tables reads
    three footers. ``replace`` returns a new bundle with some tables swapped,
    which is how erasure and ingestion jobs hand back the next snapshot.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} is not in this bundle")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.root, merged)

    def load_all(self, names: Iterable[str] = ALL_TABLES) -> "Tables":
        for n in names:
            self[n]
        return self


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = ALL_TABLES) -> Tables:
    """Read the named tables eagerly (schemas checked now) into a bundle."""
    return Tables(spark, root).load_all(names)


def table_row_counts(t: Tables, names: Iterable[str] = ALL_TABLES) -> DataFrame:
    """One row per table: table_name and row_count, every repeated row counted.

    The counts are one aggregate per table, unioned, so Spark runs them as one
    job over metadata-sized plans (Parquet counts use row-group statistics).
    """
    parts = [
        t[n].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _resolved(spark: SparkSession, path: str):
    """(file system, absolute path) of a folder that may be relative or hold special characters."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = located.getFileSystem(spark._jsc.hadoopConfiguration())
    return system, system.makeQualified(located)


def write_tables(t: Tables, dest: str, mode: str = "refresh",
                 names: Iterable[str] = CHAT_TABLES, for_lookups: bool = False,
                 files: int | None = None) -> DataFrame:
    """Write tables under ``dest`` as ``<table>.parquet`` folders, parents first.

    ``mode`` is ``"refresh"`` (a new copy holding exactly the given rows; a
    table folder that already exists is refused, never emptied) or
    ``"append"`` (rows are added to an existing copy, whose earlier rows stay).
    A destination that any written table reads from is refused before anything
    is written. Returns one row per table with the number of rows this run
    wrote, observed during the write itself rather than by a second pass.

    ``for_lookups`` places messages so that reading one channel, one sender or
    one period skips most files. It costs a pass for the value ranges and a
    shuffle, which pay for copies that are read often. ``files`` fixes the
    number of their files.
    """
    if mode not in ("refresh", "append"):
        raise ValueError(f"mode must be 'refresh' or 'append', not {mode!r}")
    dest = dest.rstrip("/")
    names = [n for n in CHAT_TABLES if n in set(names)]
    frames = {n: t[n] for n in names}
    folder = _resolved(t.spark, dest)[1].toUri().getPath().rstrip("/") + "/"
    for n, df in frames.items():
        if any(unquote(urlparse(f).path).startswith(folder) for f in df.inputFiles()):
            raise ValueError(f"refusing to write to {dest}: table {n} is read from it")
    if mode == "refresh":
        for n in names:
            system, path = _resolved(t.spark, table_path(dest, n))
            if system.exists(path):
                raise ValueError(f"refusing to refresh {dest}: table {n} already exists there")
    counts = []
    for n in names:
        df = frames[n].select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[n].fields])
        obs = Observation(f"rows_{n}_{uuid.uuid4().hex}")
        df = df.observe(obs, F.count(F.lit(1)).alias("n"))
        if for_lookups and n in LOOKUP_COLUMNS:
            df = clustered(df, LOOKUP_COLUMNS[n], files)
        writer = df.sortWithinPartitions(*WRITE_ORDER[n]).write.mode("errorifexists" if mode == "refresh" else "append")
        for c in BLOOM_COLUMNS.get(n, ()):
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        writer.parquet(table_path(dest, n))
        counts.append((n, int(obs.get["n"])))
    spark = t.spark
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
