"""Structured Streaming jobs: live feeds, continuous posting and continuous indexing.

The chat application refreshes open pages by polling: every two seconds it
rereads a channel's whole history and the sidebar. Here the same outputs are
maintained incrementally from streams of new rows:

* ``live_channel_feed`` -- every new message with its sender's username;
* ``stream_post_messages`` -- the bulk posting checks applied to arriving requests;
* ``stream_term_postings`` -- the full-text postings kept current;
* ``live_sidebar`` -- sidebars recomputed for the members a change touches.

Exactly-once output without deleting anything: posting and postings are stateless
(or dedupe-only) plans written with Spark's file sink, whose metadata log
records which files each committed micro-batch produced, so a restarted query
resumes from its checkpoint and readers never see an uncommitted or repeated
batch. Feed and sidebars need fresh tables per batch, so they run in
``foreachBatch`` and write each attempt of a batch to its own numbered folder;
readers take the last attempt of each batch.

Late rows are never dropped: no watermark is used. Repeated copies of a message
are removed with streaming dedupe on ``message_id``, whose state grows with the
number of distinct ids (use the RocksDB state store provider for large feeds).
Posting reads its static sides (users, memberships, channels) when the query starts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import instant
from ..operators import fulltext as X
from ..operators import ingest as W
from ..operators.access import direct_conversations, joined_private_channels, public_channels
from ..operators.changes import table_changes
from ..operators.invitations import pending_channel_invitations
from ..schema import PRIMARY_KEYS, SCHEMAS
from ..sources.tables import Tables, table_path

POST_STREAM_BATCH = "post-stream"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a folder of files, or one file) as a stream
    with the table's declared schema. New files landing in the folder become new
    micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def _start(writer, once: bool, interval: str):
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer


def to_files(stream: DataFrame, out: str, checkpoint: str, once: bool = True, interval: str = "2 seconds"):
    """Append ``stream`` to the Parquet folder ``out`` through the file sink.

    ``once=True`` processes everything available and stops (batch-style runs
    and tests); ``False`` keeps polling every ``interval`` and returns the
    running query.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    query = _start(writer, once, interval).start(out)
    if once:
        query.awaitTermination()
    return query


def read_output(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Everything a file-sink query has committed to ``out`` so far."""
    if not _is_dir(spark, out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out)


# -- jobs ------------------------------------------------------------------------

FEED_SCHEMA = ("message_id string, channel_id string, sender_id string, body string, "
               "posted_at timestamp, sender_name string")


def _attempt_folder(spark: SparkSession, out: str, batch_id: int) -> str:
    """A new folder for this attempt at a batch; earlier attempts stay as they are."""
    folder = f"{out}/batch_id={batch_id}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return f"{folder}/attempt={len(system.listStatus(path)) if system.exists(path) else 0}"


def _last_attempts(rows: DataFrame) -> DataFrame:
    """The rows of each batch's last attempt. A batch can hold nearly all rows, so they
    stay where they are read and only the list of attempts, a row per batch, is sent to them."""
    final = rows.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(F.broadcast(final), ["batch_id", "attempt"])


def live_channel_feed(spark: SparkSession, root: str, out: str, checkpoint: str, once: bool = True,
                      interval: str = "2 seconds"):
    """Emit every new message once, with its sender's username (NULL when the
    sender is NULL or unknown), however late its posted_at. Users are read anew in
    every batch, so new and renamed senders appear under their current names.
    Messages whose channel is missing are still emitted; readers sort."""
    def write(batch: DataFrame, batch_id: int) -> None:
        users = Tables(spark, root).users.select(F.col("user_id").alias("sender_id"),
                                                 F.col("username").alias("sender_name"))
        batch.join(users, "sender_id", "left").select(
            "message_id", "channel_id", "sender_id", "body", "posted_at", "sender_name") \
            .write.parquet(_attempt_folder(spark, out, batch_id))

    msgs = stream_table(spark, root, "messages").dropDuplicates(["message_id"])
    query = _start(msgs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once, interval).start()
    if once:
        query.awaitTermination()
    return query


def read_feed(spark: SparkSession, out: str) -> DataFrame:
    """Every message that the live feed has emitted to ``out`` so far."""
    if not _is_dir(spark, out):
        return spark.createDataFrame([], FEED_SCHEMA)
    rows = spark.read.schema(f"{FEED_SCHEMA}, batch_id bigint, attempt int").parquet(out)
    return _last_attempts(rows).drop("batch_id", "attempt")


POST_SCHEMA = "request_id bigint, outcome string, message_id string, channel_id string, sender_id string, body string"
POSTED_SCHEMA = "message_id string, channel_id string, sender_id string, body string, posted_at timestamp"


def stream_post_messages(spark: SparkSession, root: str, out: str, checkpoint: str,
                         as_of: dt.datetime, once: bool = True):
    """Apply the bulk posting checks to post_message requests arriving on the
    write log. One query writes every request's outcome (with the reason for a
    rejection) under ``<out>/outcomes``; a second reads these outcomes as a stream
    and adds the accepted messages under ``<out>/messages``, so the two agree even
    if memberships change between a stop and a restart. Returns both queries."""
    req = stream_table(spark, root, "write_requests").where(F.col("kind") == "post_message") \
        .select("request_id", "workspace_id", "channel_id", F.col("actor_id").alias("sender_id"), "body")
    report = W.post_messages(Tables(spark, root), req, as_of, POST_STREAM_BATCH, materialize=False).report
    deciding = to_files(report.select("request_id", "outcome", "message_id", "channel_id", "sender_id", "body"),
                        f"{out}/outcomes", f"{checkpoint}/outcomes", once)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out}/outcomes")
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    posted = spark.readStream.schema(POST_SCHEMA).parquet(f"{out}/outcomes").where(F.col("outcome") == "accepted") \
        .select("message_id", "channel_id", "sender_id", "body", instant(as_of).alias("posted_at"))
    return deciding, to_files(posted, f"{out}/messages", f"{checkpoint}/messages", once)


POSTINGS_SCHEMA = "term string, message_id string, channel_id string"


def stream_term_postings(spark: SparkSession, root: str, out: str, checkpoint: str, once: bool = True):
    """Keep the full-text postings current as messages arrive (late ones too);
    repeated copies of a message add nothing."""
    msgs = stream_table(spark, root, "messages").select("message_id", "channel_id", "body") \
        .dropDuplicates(["message_id"])
    return to_files(X.postings_of_distinct(msgs), out, checkpoint, once)


SIDEBAR_SCHEMA = ("workspace_id string, user_id string, section string, item_id string, "
                  "label string, created_at timestamp")


def affected_sidebars(t: Tables, changes: DataFrame) -> DataFrame:
    """(workspace_id, user_id) of the sidebars a batch of changes can alter; a NULL
    user stands for the public channels, which a workspace's members share.

    ``changes`` has (source, workspace_id, channel_id, user_id): a new workspace
    member, channel, channel membership or channel invitation. The user named by
    a change is affected. So are all members of a direct channel that someone
    joins, whose partner list changes, and everyone already in or invited to a
    channel whose own row arrives after theirs. Changes of source 'sidebar' name
    a sidebar outright (see ``write_sidebar_removals``).
    """
    homes = t.channels.select("channel_id", F.col("workspace_id").alias("_home"), "type")
    # New workspace members name no channel; in the join they would all meet in one task.
    c = changes.where("channel_id IS NOT NULL").join(homes, "channel_id", "left") \
        .unionByName(changes.where("channel_id IS NULL"), allowMissingColumns=True) \
        .withColumn("workspace_id", F.coalesce("workspace_id", "_home"))
    named = c.where(F.col("user_id").isNotNull()).select("workspace_id", "user_id")
    new_channel = F.col("source") == "channel"
    watched = c.where((new_channel & (F.col("type") != "public"))
                      | ((F.col("source") == "membership") & (F.col("type") == "direct")))
    people = t.channel_memberships.select("channel_id", "user_id").unionByName(
        t.channel_invitations.select("channel_id", F.col("invitee_id").alias("user_id")))
    peers = watched.select("channel_id", "workspace_id").distinct().join(people, "channel_id") \
        .select("workspace_id", "user_id")
    outright = (F.col("source") == "sidebar") & F.col("user_id").isNull()
    shared = c.where((new_channel & (F.col("type") == "public")) | outright) \
        .select("workspace_id", F.lit(None).cast("string").alias("user_id"))
    return named.unionByName(peers).unionByName(shared).where(F.col("workspace_id").isNotNull()).distinct()


def sidebar_rows(t: Tables, keys: DataFrame) -> DataFrame:
    """The sidebar rows of each (workspace_id, user_id) in ``keys``.

    A member's own rows are the private channels joined ('channel'), direct
    conversations named by partner ('direct') and pending invitations
    ('invitation'). Rows with a NULL user hold the public channels once for the
    whole workspace. One 'sidebar' row heads each, so that an empty one shows too.
    """
    views = keys.where(F.col("user_id").isNotNull()) \
        .withColumn("request_id", F.concat_ws("/", "workspace_id", "user_id"))
    none = F.lit(None).cast("string")

    def section(rows: DataFrame, name: str, item: str, label: str, created: str | None = "created_at") -> DataFrame:
        at = F.col(created) if created else F.lit(None).cast("timestamp")
        return rows.select("workspace_id", "user_id", F.lit(name).alias("section"), F.col(item).alias("item_id"),
                           F.col(label).alias("label"), at.alias("created_at"))

    def own(rows: DataFrame) -> DataFrame:
        return rows.drop("workspace_id", "user_id").join(views, "request_id")

    shared = public_channels(t, keys.where(F.col("user_id").isNull())).withColumn("user_id", none)
    heads = keys.withColumn("_none", none)
    return (section(shared, "channel", "channel_id", "name")
            .unionByName(section(own(joined_private_channels(t, views)), "channel", "channel_id", "name"))
            .unionByName(section(own(direct_conversations(t, views)), "direct", "channel_id", "name"))
            .unionByName(section(own(pending_channel_invitations(t, views)), "invitation", "invitation_id",
                                 "channel_name", None))
            .unionByName(section(heads, "sidebar", "_none", "_none", None)))


_WATCHED = {  # table -> (source of its changes, column of the user they concern)
    "workspace_memberships": ("workspace_member", "user_id"), "channels": ("channel", "creator_id"),
    "channel_memberships": ("membership", "user_id"), "channel_invitations": ("invitation", "invitee_id"),
}
_CHANGES = "source string, workspace_id string, channel_id string, user_id string"


def write_sidebar_removals(earlier: Tables, later: Tables, folder: str) -> None:
    """Append to ``folder`` the sidebars that lose or change an entry between two snapshots.

    Streams of tables see new rows only. This job compares the snapshots, finds
    whose sidebars held the deleted and changed rows by the earlier one, and names
    them; ``live_sidebar`` reads the folder and recomputes them. Running it for
    equal snapshots starts an empty folder.
    """
    gone = []
    for name, (source, user) in _WATCHED.items():
        keys = list(PRIMARY_KEYS[name])
        changed = table_changes(earlier[name], later[name], name).where("change != 'added'").select(keys)
        rows = earlier[name].join(changed, keys, "left_semi")
        gone.append(rows.select(F.lit(source).alias("source"), *[
            (F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in ("workspace_id", "channel_id")],
            F.col(user).alias("user_id")))
    affected_sidebars(earlier, reduce(DataFrame.unionByName, gone)).select(
        F.lit("sidebar").alias("source"), "workspace_id", F.lit(None).cast("string").alias("channel_id"), "user_id") \
        .write.mode("append").parquet(folder)


def change_stream(spark: SparkSession, root: str, removals: str | None = None) -> DataFrame:
    """New workspace members, channels, channel memberships and channel invitations as one
    stream, with the sidebars named in the folder ``removals``."""
    none = F.lit(None).cast("string")

    def changes(table: str, source: str, workspace, channel, user: str) -> DataFrame:
        return stream_table(spark, root, table).select(
            F.lit(source).alias("source"), workspace.alias("workspace_id"), channel.alias("channel_id"),
            F.col(user).alias("user_id"))

    channel = F.col("channel_id")
    added = (changes("workspace_memberships", "workspace_member", F.col("workspace_id"), none, "user_id")
             .unionByName(changes("channels", "channel", F.col("workspace_id"), channel, "creator_id"))
             .unionByName(changes("channel_memberships", "membership", none, channel, "user_id"))
             .unionByName(changes("channel_invitations", "invitation", none, channel, "invitee_id")))
    return added if removals is None else added.unionByName(spark.readStream.schema(_CHANGES).parquet(removals))


def sidebar_writer(spark: SparkSession, root: str, out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing the sidebars that a batch of changes touches.

    A repeated batch goes to the next attempt folder. Each attempt holds an
    'attempt' row, so that it counts even when it has no sidebar to write.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        t = Tables(spark, root)
        mark = spark.range(1).select(*[F.lit("attempt" if f.name == "section" else None).cast(f.dataType).alias(f.name)
                                       for f in spark.createDataFrame([], SIDEBAR_SCHEMA).schema])
        sidebar_rows(t, affected_sidebars(t, batch)).unionByName(mark) \
            .write.parquet(_attempt_folder(spark, out, batch_id))

    return write


def live_sidebar(spark: SparkSession, root: str, out: str, checkpoint: str, once: bool = True,
                 interval: str = "2 seconds", removals: str | None = None):
    """Recompute the sidebars each batch of changes touches and write them anew;
    readers take the latest of each. Tables are re-read in every batch, so the
    sidebars reflect all changes. Deleted rows take effect through ``removals``,
    the folder that ``write_sidebar_removals`` appends to."""
    writer = change_stream(spark, root, removals).writeStream.foreachBatch(sidebar_writer(spark, root, out)) \
        .option("checkpointLocation", checkpoint)
    query = _start(writer, once, interval).start()
    if once:
        query.awaitTermination()
    return query


def latest_sidebars(spark: SparkSession, out: str) -> DataFrame:
    """Each sidebar as of the last attempt of the latest batch that touched it. A
    member sees the rows under the own user_id and the workspace's with a NULL one."""
    if not _is_dir(spark, out):
        return spark.createDataFrame([], SIDEBAR_SCHEMA)
    rows = _last_attempts(spark.read.parquet(out)).where(F.col("section") != "attempt")
    latest = rows.groupBy(F.col("workspace_id").alias("_workspace"), F.col("user_id").alias("_user")) \
        .agg(F.max("batch_id").alias("_latest"))
    return rows.join(latest, (F.col("workspace_id") == F.col("_workspace")) & F.col("user_id").eqNullSafe(F.col("_user"))
                     & (F.col("batch_id") == F.col("_latest"))) \
        .select("workspace_id", "user_id", "section", "item_id", "label", "created_at")
