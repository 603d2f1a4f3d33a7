"""Copy the chat tables between a relational database and Parquet, in parallel.

``import_from_database`` reads each table in slices by the leading hex digits of
its UUID primary key (plus one slice for NULL keys), so the slices are disjoint
and together cover the table: no row is dropped or repeated, and each slice is
one Spark task with its own connection. Values are cast to the declared types:
UUIDs to lower-case text, enumerations to their labels, times to UTC instants.

``export_to_database`` writes tables parents before children, so foreign keys
hold at every step, replacing (truncate and load, keeping the DDL) or
appending rows. The number of concurrent connections is bounded by
``max_connections`` per table.

The statements are written for PostgreSQL (``CAST(x AS text)``, ``SET TIME
ZONE``); the JDBC driver jar must be on the classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import CHAT_TABLES, PRIMARY_KEYS, SCHEMAS
from .tables import Tables, write_tables

HEX = "0123456789abcdef"


def slice_predicates(key: str, digits: int = 2) -> list[str]:
    """WHERE clauses that split a table by the first ``digits`` hex characters of
    ``key`` (16**digits slices), plus one for NULL keys and keys that do not
    start with hex digits."""
    prefixes = [""]
    for _ in range(digits):
        prefixes = [p + h for p in prefixes for h in HEX]
    text = f"lower(CAST({key} AS text))"
    preds = [f"substr({text}, 1, {digits}) = '{p}'" for p in prefixes]
    preds.append(f"{key} IS NULL OR substr({text}, 1, {digits}) !~ '^[0-9a-f]{{{digits}}}$'")
    return preds


def _typed(df: DataFrame, table: str) -> DataFrame:
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if f.dataType.simpleString() == "string":
            c = F.lower(c.cast("string")) if f.name.endswith("_id") else c.cast("string")
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_database_tables(spark: SparkSession, url: str, properties: Mapping[str, str],
                         tables: Iterable[str] = CHAT_TABLES, digits: int = 2) -> Tables:
    """The chat tables as typed DataFrames read in parallel slices."""
    props = {"sessionInitStatement": "SET TIME ZONE 'UTC'", "fetchsize": "10000", **properties}
    frames = {}
    for table in tables:
        key = PRIMARY_KEYS[table][0]
        raw = spark.read.jdbc(url, table, predicates=slice_predicates(key, digits), properties=props)
        frames[table] = _typed(raw, table)
    return Tables(spark, None, frames)


def import_from_database(spark: SparkSession, url: str, properties: Mapping[str, str], dest: str,
                         digits: int = 2) -> DataFrame:
    """Copy the nine chat tables to typed Parquet tables under ``dest``; returns
    (table_name, row_count) as written."""
    t = read_database_tables(spark, url, properties, CHAT_TABLES, digits)
    written = write_tables(t, dest, mode="refresh")
    return written.withColumnRenamed("rows_written", "row_count")


def export_to_database(t: Tables, url: str, properties: Mapping[str, str], mode: str = "replace",
                       tables: Iterable[str] = CHAT_TABLES, max_connections: int = 8) -> None:
    """Write tables to the database, parents before children.

    ``mode`` is ``"replace"`` (truncate, keeping the table definitions, then
    load) or ``"append"``. Text ids and enum labels are passed as untyped
    strings so the database casts them to its UUID and enum types.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    props = {"stringtype": "unspecified", "batchsize": "5000", **properties}
    if mode == "replace":
        props["truncate"] = "true"
        props["cascadeTruncate"] = "true"
        # Children first when emptying, so no foreign key blocks the truncation.
        for table in reversed([n for n in CHAT_TABLES if n in set(tables)]):
            t[table].limit(0).write.jdbc(url, table, mode="overwrite", properties=props)
    for table in [n for n in CHAT_TABLES if n in set(tables)]:
        df = t[table].select(*SCHEMAS[table].fieldNames())
        df.coalesce(max_connections).write.jdbc(url, table, mode="append", properties=props)
