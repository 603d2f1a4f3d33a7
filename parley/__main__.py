"""Run one ready-made job from the command line and write its result.

    python -m parley search_member_messages s3://bucket/chat s3://bucket/out/hits
    python -m parley --list

(On a cluster, ship the package with ``--py-files`` and submit this module's file.)

The result is written as Parquet to a new folder (an existing one is refused,
never replaced). Settings from ``parley.session.CLUSTER_SETTINGS`` fill in what
the submitting environment leaves unset; the shared checkpoint folder comes from
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import jobs


def job_names() -> list[str]:
    """Every ready-made job of (spark, root)."""
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def run(spark, name: str, root: str, out: str, fmt: str = "parquet") -> None:
    """Run job ``name`` over the tables under ``root`` and write it to ``out``."""
    if name not in job_names():
        raise SystemExit(f"unknown job {name!r}; use --list")
    getattr(jobs, name)(spark, root).write.mode("errorifexists").format(fmt).save(out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="parley", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet for every table")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = inspect.getdoc(getattr(jobs, name)).split("\n")[0]
            print(f"{name:36s} {doc}")
        return
    if not (args.job and args.root and args.out):
        parser.error("job, root and out are required")
    from pyspark.sql import SparkSession

    from .session import CLUSTER_SETTINGS

    builder = SparkSession.builder.appName(f"parley-{args.job}")
    spark = builder.getOrCreate()
    for key, value in CLUSTER_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings can only come from the submitting environment
                pass
    run(spark, args.job, args.root, args.out, args.format)


if __name__ == "__main__":
    main(sys.argv[1:])
