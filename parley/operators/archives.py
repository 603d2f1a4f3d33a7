"""Archives of whole workspaces that can be read without the database."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import Tables
from .messages import with_sender_name
from .stewardship import utc_day


def archive_sections(t: Tables) -> dict[str, DataFrame]:
    """The rows of every workspace's archive by section, each with its workspace_id.

    'members' has one row per membership, 'channels' one per channel and member
    (one with NULL user for an empty channel), 'messages' one per distinct message
    of an existing channel, with its UTC day. Usernames are NULL for users that
    are missing.
    """
    homes = t.channels.select("workspace_id", "channel_id", "name", "type", "creator_id", "created_at").distinct() \
        .join(t.workspaces.select("workspace_id"), "workspace_id", "left_semi")
    members = t.workspace_memberships.distinct().join(t.workspaces.select("workspace_id"), "workspace_id", "left_semi")
    seats = homes.join(t.channel_memberships.select("channel_id", "user_id", "joined_at").distinct(), "channel_id", "left")
    posts = t.messages.select("message_id", "channel_id", "sender_id", "posted_at", "body").dropDuplicates(["message_id"]) \
        .join(homes.select("workspace_id", "channel_id"), "channel_id").withColumn("day", utc_day("posted_at"))

    def named(rows: DataFrame) -> DataFrame:
        return with_sender_name(rows.withColumnRenamed("user_id", "sender_id"), t, "username") \
            .withColumnRenamed("sender_id", "user_id")

    return {"members": named(members), "channels": named(seats), "messages": with_sender_name(posts, t, "username")}


def write_workspace_archives(t: Tables, out: str) -> DataFrame:
    """Write ``<out>/workspace_id=<id>/`` for every workspace and return the manifest.

    An archive's rows name their ``section`` and leave the columns of the others
    NULL, so that a small workspace is one file: files, not rows, cost most of the
    time when there are many workspaces. Rows are range-sorted by workspace,
    section, channel and time before they are written, so a very busy channel is
    spread over several tasks and files. The manifest has one row per workspace
    for its members and its channels, also when there are none, and one per
    channel and day with messages: workspace_id, section, channel_id, day, n_rows.
    """
    order = ["workspace_id", "section", "channel_id", "posted_at", "message_id", "user_id"]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        part.withColumn("section", F.lit(section)) for section, part in archive_sections(t).items()])
    # Tasks put their own files in place, as one process moving every workspace's folder would take as long as writing them.
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("workspace_id") \
        .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(out)
    place = ["workspace_id", "section", "channel_id", "day"]
    held = stored(t.spark.read.schema(rows.select(place).schema).parquet(out).groupBy(place).agg(F.count(F.lit(1)).alias("n_rows")),
                  "archive-counts")
    manifest = held.where(F.col("section") == "messages")
    for section, n in (("members", F.sum("n_rows")), ("channels", F.count("channel_id"))):
        counts = held.where(F.col("section") == section).groupBy("workspace_id").agg(n.alias("n_rows"))
        manifest = manifest.unionByName(t.workspaces.select("workspace_id").distinct().join(counts, "workspace_id", "left").select(
            "workspace_id", F.lit(section).alias("section"), F.lit(None).cast("string").alias("channel_id"),
            F.lit(None).cast("date").alias("day"), F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    return manifest
