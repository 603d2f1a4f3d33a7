"""Workspace archives: what one folder holds, and in how many files."""

from pathlib import Path

from conftest import data_dir
from parley.operators.archives import archive_sections, write_workspace_archives
from parley.sources.tables import Tables


def test_a_small_workspace_is_one_file_with_all_its_sections(spark, tmp_path):
    t = Tables(spark, data_dir("sf0.001"))
    busiest = t.workspace_memberships.groupBy("workspace_id").count().orderBy("count", ascending=False).first().workspace_id
    one = t.replace(**{name: t[name].where(t[name].workspace_id == busiest)
                       for name in ("workspaces", "workspace_memberships", "channels")})
    out = f"{tmp_path}/archives"
    write_workspace_archives(one, out)
    assert len(list(Path(out).rglob("*.parquet"))) == 1
    archive = spark.read.parquet(f"{out}/workspace_id={busiest}")
    for section, rows in archive_sections(one).items():
        columns = [c for c in rows.columns if c != "workspace_id"]
        kept = [tuple(r) for r in archive.where(archive.section == section).select(columns).collect()]
        assert kept and sorted(kept, key=repr) == sorted([tuple(r) for r in rows.select(columns).collect()], key=repr)
