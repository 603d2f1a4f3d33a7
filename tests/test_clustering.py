"""Clustered files hold the same rows and let lookups by any clustered column skip most files."""

import glob

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from parley.schema import empty
from parley.sources.clustering import clustered, with_curve_position
from parley.sources.tables import Tables, write_tables


def _ranges(folder, column):
    out = []
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        at = meta.schema.names.index(column)
        stats = [meta.row_group(g).column(at).statistics for g in range(meta.num_row_groups)]
        stats = [s for s in stats if s is not None and s.has_min_max]
        if stats:
            out.append((min(s.min for s in stats), max(s.max for s in stats)))
    return out


def test_lookups_by_channel_sender_or_time_skip_most_files(spark, tmp_path):
    source = Tables(spark, data_dir("sf0.01"))
    old = spark.conf.get("spark.sql.parquet.outputTimestampType")
    try:  # the default type has no minimum and maximum
        spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
        counts = write_tables(source, str(tmp_path), names=["messages"], for_lookups=True, files=64).first()
    finally:
        spark.conf.set("spark.sql.parquet.outputTimestampType", old)
    copy = Tables(spark, str(tmp_path)).messages
    assert counts["rows_written"] == source.messages.count() == copy.count()
    assert copy.exceptAll(source.messages).isEmpty()
    for column in ("channel_id", "sender_id", "posted_at"):
        ranges = _ranges(tmp_path / "messages.parquet", column)
        values = sorted(v for v in pq.read_table(tmp_path / "messages.parquet", columns=[column])[column]
                        .to_pylist() if v is not None)[::101]
        read = sum(low <= v <= high for v in values for low, high in ranges) / len(values)
        assert read <= 0.45 * len(ranges), f"{column}: {read} of {len(ranges)} files"


def test_one_value_in_most_rows_is_divided_among_files(spark):
    rows = spark.range(20_000).selectExpr("if(id % 10 < 9, 'general', concat('c', id)) AS channel", "id AS at")
    sizes = [r["count"] for r in clustered(rows, ("channel", "at"), 8)
             .selectExpr("spark_partition_id() AS p").groupBy("p").count().collect()]
    assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 5_000


def test_empty_tables_nulls_and_too_many_columns(spark):
    assert clustered(empty(spark, "messages"), ("channel_id", "posted_at")).count() == 0
    rows = spark.createDataFrame([(None, 1), ("é", None), ("", 2), ("é", None)], "a string, b long")
    assert sorted(clustered(rows, ("a", "b"), 2).collect(), key=repr) == sorted(rows.collect(), key=repr)
    with pytest.raises(ValueError, match="columns"):
        with_curve_position(rows, ("a",) * 8)
