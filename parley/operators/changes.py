"""What changed between two snapshots of the chat tables, deletions included.

Sidebars, indexes and copies that follow new rows alone keep what was deleted.
Comparing snapshots by key yields every added, changed and deleted row. Rows meet
in one join per table on their narrow form, in which long text is a digest;
full rows are read again only for keys that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import join_key
from ..schema import CHAT_TABLES, PRIMARY_KEYS, SCHEMAS
from ..session import stored
from ..sources.tables import Tables, table_path

PLAIN_LENGTH = 64  # longer text is compared by its SHA-256, whose marked form is longer than this


def _comparable(column: str, kind: str) -> Column:
    if kind != "string":
        return F.col(column)
    return F.when(F.length(column) <= PLAIN_LENGTH, F.col(column)).otherwise(F.concat(F.lit("#"), F.sha2(column, 256)))


def _narrow(rows: DataFrame, name: str, side: str) -> DataFrame:
    """One row per key with its values as a struct; of rows that repeat a key, the smallest counts."""
    keys = PRIMARY_KEYS[name]
    values = [_comparable(f.name, f.dataType.simpleString()).alias(f.name) for f in SCHEMAS[name] if f.name not in keys]
    return rows.groupBy(*keys).agg(F.min(F.struct(*values)).alias(side))


def table_changes(earlier: DataFrame, later: DataFrame, name: str) -> DataFrame:
    """The key columns, ``change`` and ``changed_columns`` of every row that differs.

    ``change`` is 'added' (only in ``later``), 'deleted' (only in ``earlier``) or
    'changed'; ``changed_columns`` is in table order and NULL unless 'changed'.
    Values compare exactly and two NULLs are equal. Identical repeated rows count
    once.
    """
    columns = [f.name for f in SCHEMAS[name] if f.name not in PRIMARY_KEYS[name]]
    both = _narrow(earlier, name, "_before").join(_narrow(later, name, "_after"), list(PRIMARY_KEYS[name]), "full_outer")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("_before").isNull(), "added").when(F.col("_after").isNull(), "deleted") \
        .when(F.size(differing) > 0, "changed")
    return both.select(*PRIMARY_KEYS[name], change.alias("change"),
                       F.when(change == "changed", differing).alias("changed_columns")).where(F.col("change").isNotNull())


def write_changes(earlier: Tables, later: Tables, out: str) -> DataFrame:
    """Compare all chat tables and write, under the new folder ``out``, the added and changed rows
    with their new values (``<table>.parquet``) and the deleted keys (``deleted_<table>.parquet``).

    Returns one row per differing key: table_name, row_key, change, changed_columns.
    """
    report = []
    for name in CHAT_TABLES:
        keys = list(PRIMARY_KEYS[name])
        changes = stored(table_changes(earlier[name], later[name], name), f"changes-{name}")
        later[name].join(changes.where("change != 'deleted'").select(keys), keys, "left_semi") \
            .dropDuplicates(keys).write.parquet(table_path(out, name))
        changes.where("change = 'deleted'").select(keys).write.parquet(table_path(out, f"deleted_{name}"))
        report.append(changes.select(F.lit(name).alias("table_name"), join_key(*keys).alias("row_key"),
                                     "change", "changed_columns"))
    return reduce(DataFrame.unionByName, report)


def apply_changes(earlier: Tables, out: str) -> Tables:
    """``earlier`` with the changes that ``write_changes`` wrote to ``out``, which gives the later snapshot."""
    after = {}
    for name in CHAT_TABLES:
        keys = list(PRIMARY_KEYS[name])
        new = earlier.spark.read.schema(SCHEMAS[name]).parquet(table_path(out, name))
        deleted = earlier.spark.read.parquet(table_path(out, f"deleted_{name}"))
        after[name] = earlier[name].join(new.select(keys).unionByName(deleted), keys, "left_anti") \
            .unionByName(new).select(SCHEMAS[name].fieldNames())
    return earlier.replace(**after)
