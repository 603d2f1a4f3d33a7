"""Messages that mention people, with the time of their next words in the same channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import Tables

WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"  # none may touch a mention on either side


def mentioned_names(messages: DataFrame, names: DataFrame) -> DataFrame:
    """(message_id, username) for every name that follows an '@' in a message's body.

    Where several names fit at one '@', the longest counts. Bodies are not
    compared with every name: the text after an '@' is cut at each length that a
    name has, and the cuts are joined to ``names`` (username). Equal texts after
    an '@' of one message are looked up once.
    """
    names = names.where(F.length("username") > 0).select("username").distinct()
    found = names.agg(F.array_sort(F.collect_set(F.length("username"))).alias("lengths")).first()["lengths"]
    if not found:
        return messages.select("message_id", F.lit("").alias("username")).limit(0)
    lengths = F.array(*[F.lit(n) for n in found])
    # The character before an '@' is matched too, so the body gets one in front.
    # Half a surrogate pair is never that character.
    after = F.regexp_extract_all(
        F.concat(F.lit(" "), "body"),
        F.lit(rf"(?s)[^\p{{L}}\p{{M}}\p{{N}}\p{{Cs}}](?=@(.{{1,{found[-1] + 1}}}))"), F.lit(1))
    tails = messages.where(F.contains("body", F.lit("@"))) \
        .select("message_id", F.explode(F.array_distinct(after)).alias("tail"))
    fits = F.filter(lengths, lambda n: (n <= F.length("tail"))
                    & ~F.substring(F.col("tail"), n + 1, F.lit(1)).rlike(WORD_CHARACTER))
    cuts = tails.select("message_id", F.xxhash64("tail").alias("place"), F.explode(
        F.transform(fits, lambda n: F.substring(F.col("tail"), F.lit(1), n))).alias("username"))
    longest = F.max_by("username", F.length("username")).alias("username")
    return cuts.join(names, "username").groupBy("message_id", "place").agg(longest) \
        .select("message_id", "username").distinct()


def _next_post(asked: DataFrame, posts: DataFrame) -> DataFrame:
    """``asked`` (user_id, channel_id, posted_at) with ``answered_at``, the user's next post there.

    Times are compared within an hour, and hours by their first post, so a bot
    that writes all day in one channel is spread over its hours.
    """
    person = ["user_id", "channel_id"]
    hour = F.floor(F.unix_seconds("posted_at") / 3600).alias("hour")
    asked = asked.select(*person, "posted_at").distinct()
    posts = posts.select(F.col("sender_id").alias("user_id"), "channel_id", "posted_at") \
        .join(asked.select(*person).distinct(), person, "left_semi").distinct()
    moments = asked.select(*person, hour, "posted_at", F.lit(None).cast("timestamp").alias("post")) \
        .unionByName(posts.select(*person, hour, "posted_at", F.col("posted_at").alias("post")))
    # Latest first, and only strictly later rows are in the frame.
    later = Window.partitionBy(*person, "hour").orderBy(-F.unix_micros("posted_at")) \
        .rangeBetween(Window.unboundedPreceding, -1)
    same_hour = moments.withColumn("in_hour", F.min("post").over(later)).where(F.col("post").isNull())
    later_hours = Window.partitionBy(*person).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*person, "hour").agg(F.min("post").alias("first")) \
        .withColumn("after_hour", F.min("first").over(later_hours))
    return same_hour.join(hours, [*person, "hour"]) \
        .select(*person, "posted_at", F.coalesce("in_hour", "after_hour").alias("answered_at"))


def mention_inbox(t: Tables) -> DataFrame:
    """Every user's mentions in channels they can read, one row per user and message.

    A mention is '@' and a username in its exact case, with no letter, mark or
    number touching it on either side: 'ops@anna.test' does not mention anna. The
    user must be in the workspace, and in the channel unless it is public.
    ``answered_at`` is when they next posted in that channel, null if never.
    Identical copies of a message count once; own messages count like others.
    """
    columns = ["message_id", "channel_id", "sender_id", "posted_at", "body"]
    people = t.users.select("user_id", "username").distinct()
    named = mentioned_names(t.messages, people).join(people, "username").select("message_id", "user_id")
    channels = t.channels.select("channel_id", "workspace_id", "type").distinct()
    addressed = t.messages.where(F.contains("body", F.lit("@")))  # few, and all others mention nobody
    rows = addressed.select("message_id", "channel_id", "posted_at").distinct().join(named, "message_id") \
        .join(channels, "channel_id") \
        .join(t.workspace_memberships.select("workspace_id", "user_id"), ["workspace_id", "user_id"], "left_semi")
    seats = t.channel_memberships.select("channel_id", "user_id").distinct().withColumn("seat", F.lit(True))
    rows = rows.join(seats, ["channel_id", "user_id"], "left").where(
        (F.col("type") == "public") | (F.col("type").isin("private", "direct") & F.col("seat")))
    answered = rows.join(_next_post(rows, t.messages), ["user_id", "channel_id", "posted_at"]) \
        .select("user_id", "message_id", "workspace_id", "answered_at")
    return answered.join(addressed.select(columns).dropDuplicates(["message_id"]), "message_id") \
        .select("user_id", "message_id", "workspace_id", "channel_id", "sender_id", "posted_at", "body", "answered_at")
