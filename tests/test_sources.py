"""Table reading details and the database slicing rule."""

import datetime as dt
import uuid

import duckdb
import pytest

from parley.sources.database import slice_predicates
from parley.sources.tables import read_table


def test_wall_clock_times_are_read_as_utc_instants(spark, tmp_path):
    spark.createDataFrame(
        [("c1", "w1", None, "public", "u1", dt.datetime(2026, 3, 5, 9, 6, 59))],
        "channel_id string, workspace_id string, name string, type string, creator_id string, "
        "created_at timestamp_ntz").write.parquet(str(tmp_path / "channels.parquet"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = read_table(spark, str(tmp_path), "channels")
        assert dict(df.dtypes)["created_at"] == "timestamp"
        got = df.selectExpr("unix_micros(created_at) AS us").collect()[0]["us"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = int((dt.datetime(2026, 3, 5, 9, 6, 59, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000)
    assert got == want


@pytest.mark.parametrize("digits", [1, 2])
def test_database_slices_are_disjoint_and_complete(digits):
    keys = [str(uuid.uuid4()) for _ in range(300)] + [str(uuid.uuid4()).upper() for _ in range(20)]
    keys += [None, "zz-not-hex", "", "g0"]  # made-up odd keys
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?)", [(k,) for k in keys])
    preds = slice_predicates("k", digits)
    assert len(preds) == 16 ** digits + 1
    hits = " + ".join(f"CAST(coalesce(({p}), FALSE) AS INTEGER)" for p in preds)
    counts = [r[0] for r in con.execute(f"SELECT {hits} FROM t").fetchall()]
    assert counts == [1] * len(keys)


def test_command_line_runner_writes_a_new_folder(spark, tmp_path):
    from conftest import data_dir
    from parley.__main__ import job_names, run

    assert "search_member_messages" in job_names() and len(job_names()) >= 60
    out = str(tmp_path / "profiles")
    run(spark, "user_profiles", data_dir("sf0.001"), out)
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        run(spark, "user_profiles", data_dir("sf0.001"), out)


def test_a_table_is_never_written_over_its_own_source(spark, tmp_path):
    from conftest import data_dir
    from parley.sources.tables import Tables, write_tables

    source = str(tmp_path / "with space")
    write_tables(Tables(spark, data_dir("sf0.001")), source, names=["profiles"])
    t = Tables(spark, source)
    before = t.profiles.count()
    with pytest.raises(ValueError, match="read from it"):
        write_tables(t, source, "append", names=["profiles"])
    with pytest.raises(ValueError, match="already exists"):
        write_tables(Tables(spark, data_dir("sf0.001")), source, names=["users", "profiles"])
    assert not (tmp_path / "with space" / "users.parquet").exists()
    assert Tables(spark, source).profiles.count() == before
