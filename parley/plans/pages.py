"""Whole pages served in bulk: the channel page, the search page and the sidebar.

Each page combines several operators behind the application's gates. The flat
page jobs return one row per (request, page element) with a ``section`` column,
so pages of any size stay distributed rows; ``workspace_overview`` nests the
sidebar into one row per request, as a page renderer wants it.

The gates reproduce the application's, holes included; they are **not a
security boundary**.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.ordering import sequence_within
from ..operators import access as A
from ..operators import invitations as I
from ..operators import messages as M
from ..session import pin
from ..sources.tables import Tables

PAGE_COLUMNS = (
    ("request_id", "bigint"), ("section", "string"), ("workspace_id", "string"), ("channel_id", "string"), ("seq", "int"), ("item_id", "string"),
    ("label", "string"), ("detail", "string"), ("body", "string"), ("at", "timestamp"),
    ("flag", "boolean"), ("n", "bigint"),
)

# Members in one row of the overview; a larger workspace continues in further rows.
MEMBERS_PER_ROW = 5_000


def page_rows(df: DataFrame, section: str, **cols) -> DataFrame:
    """Project ``df`` onto the common page-row shape; unnamed columns are NULL."""
    out = []
    for name, typ in PAGE_COLUMNS:
        if name == "section":
            out.append(F.lit(section).alias(name))
        elif name in cols:
            c = cols[name]
            out.append((F.col(c) if isinstance(c, str) else c).cast(typ).alias(name))
        elif name == "request_id":
            out.append(F.col("request_id").cast(typ).alias(name))
        else:
            out.append(F.lit(None).cast(typ).alias(name))
    return df.select(*out)


def sidebar_sections(t: Tables, views: DataFrame) -> DataFrame:
    """The sidebar lists of page views.

    Each view has 'workspace' rows (the viewer's joined workspaces), 'channel' rows
    (private channels the viewer belongs to), 'direct' and 'invitation' rows. What
    all viewers of a workspace see alike, its 'public_channel' and 'member' rows,
    appears once per workspace with the workspace_id set and a NULL request_id.
    """
    nobody = F.lit(None)
    cards = views.select("request_id", "user_id").join(A.user_workspaces(t, views), "user_id")
    workspaces = page_rows(cards, "workspace", item_id="workspace_id", label="name", detail="description_label",
                           at="created_at")
    public = page_rows(A.public_channels(t, views), "public_channel", request_id=nobody, workspace_id="workspace_id",
                       item_id="channel_id", label="name", detail="type", at="created_at")
    members = page_rows(A.workspace_roster(t, views), "member", request_id=nobody, workspace_id="workspace_id",
                        item_id="user_id", label="username", detail="role", at="created_at")
    private = page_rows(A.joined_private_channels(t, views), "channel", item_id="channel_id", label="name",
                        detail="type", at="created_at")
    dms = page_rows(A.direct_conversations(t, views), "direct", item_id="channel_id", label="name",
                    detail="other_user_id", at="created_at")
    invites = page_rows(I.pending_channel_invitations(t, views), "invitation", item_id="invitation_id",
                        label="channel_name", detail="inviter_name")
    return workspaces.unionByName(public).unionByName(members).unionByName(private).unionByName(dms) \
        .unionByName(invites)


def _headers(t: Tables, requests: DataFrame) -> DataFrame:
    """Channel header per request: '#name' style channel name, or for a direct
    channel the smallest username among its other members ('Unknown' if none)."""
    ch = t.channels.select("channel_id", "type", "name")
    partners = M.two_smallest_members(t)
    rows = requests.select("request_id", "workspace_id", "channel_id", "user_id").join(ch, "channel_id") \
        .join(partners, "channel_id", "left")
    partner = F.when(F.col("_first.user_id") != F.col("user_id"), F.col("_first.username")) \
        .otherwise(F.col("_second.username"))
    label = F.when(F.col("type") == "direct", F.coalesce(partner, F.lit(A.SELF_CONVERSATION_HEADER))) \
        .otherwise(F.col("name"))
    return rows.select("request_id", "workspace_id", label.alias("label"), F.col("type").alias("detail"))


def channel_page(t: Tables, requests: DataFrame) -> DataFrame:
    """Channel page opens: (request_id, workspace_id, channel_id, user_id).

    Every request gets a 'verdict' row (flag = allowed, detail = reason).
    Allowed requests also get a 'header' row with the workspace_id that leads to
    the shared sidebar rows, the sidebar sections and a 'history' row naming the channel whose history the page shows (n = its
    message count). Each opened channel's full history appears once, as
    'message' rows with a NULL request_id and the channel_id set (seq oldest
    first, label = sender name): a busy channel opened by a thousand requests
    is numbered and emitted once, not a thousand times. Readers join a page's
    'history' row to the messages of its channel.
    """
    verdict = pin(A.channel_access(t, requests))
    rows = [page_rows(verdict, "verdict", flag="allowed", detail="reason")]
    allowed = requests.join(verdict.where("allowed").select("request_id"), "request_id", "left_semi")
    rows.append(page_rows(_headers(t, allowed), "header", workspace_id="workspace_id", label="label", detail="detail"))
    rows.append(sidebar_sections(t, allowed.select("request_id", "workspace_id", "user_id")))
    opened = allowed.select("channel_id").distinct()
    history = M.channel_timeline(t, scope=opened)
    sizes = history.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_n"))
    pointers = allowed.select("request_id", "channel_id").join(sizes, "channel_id", "left")
    rows.append(page_rows(pointers, "history", channel_id="channel_id", item_id="channel_id",
                          n=F.coalesce("_n", F.lit(0))))
    rows.append(page_rows(history.withColumn("request_id", F.lit(None).cast("bigint")), "message",
                          channel_id="channel_id", seq="seq", item_id="message_id", label="sender_name",
                          detail="sender_id", body="body", at="posted_at"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def search_page(t: Tables, requests: DataFrame) -> DataFrame:
    """Workspace search pages: (request_id, workspace_id, user_id, keyword).

    Every request gets a 'gate' row (flag = member). Members also get a 'count'
    row (n = hits), one 'hit' row per hit as a search card (seq newest first,
    label = channel badge, detail = sender) and the sidebar sections.
    """
    gate = pin(A.workspace_access(t, requests.select("request_id", "workspace_id", "user_id")))
    rows = [page_rows(gate, "gate", flag="is_member", workspace_id="workspace_id", item_id="workspace_id",
                      label="name")]
    # The hits feed the count, the cards and their order: decide them once.
    requests = requests.join(gate.where("is_member").select("request_id"), "request_id", "left_semi")
    hits = pin(M.search_workspace_messages(t, requests))
    rows.append(page_rows(M.search_hit_counts(t, requests, hits), "count", n="n_hits"))
    cards = M.message_cards_search(hits).join(hits.select("request_id", "message_id", "seq", "posted_at"),
                                              ["request_id", "message_id"])
    rows.append(page_rows(cards, "hit", seq="seq", item_id="message_id", label="channel_label",
                          detail="sender_name", body="body", at="posted_at"))
    rows.append(sidebar_sections(t, requests.select("request_id", "workspace_id", "user_id")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def workspace_overview(t: Tables, views: DataFrame, members_per_row: int = MEMBERS_PER_ROW) -> DataFrame:
    """The whole sidebar per page view as nested rows, behind the membership gate.

    Columns: request_id, part, is_member, workspace (struct), workspaces (the user's
    joined workspaces as cards), channels (visible, oldest first), members
    (by username), member_count, dms, invitations. Non-members get only
    is_member = false. Members come ``members_per_row`` at a time: part 0 holds
    all lists, and further parts hold only the members that follow, so every
    member is listed at any workspace size. Each member list is built once per
    workspace, not per request.
    """
    gate = A.workspace_access(t, views)
    ok = views.join(gate.where("is_member").select("request_id"), "request_id", "left_semi")
    cards = A.user_workspaces(t).select(
        "user_id", F.struct("name", "workspace_id", "initial", "description_label", "created_label").alias("w"))
    workspaces = ok.select("request_id", "user_id").join(cards, "user_id") \
        .groupBy("request_id").agg(F.sort_array(F.collect_list("w")).alias("workspaces"))
    channels = A.visible_channels(t, ok).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", "channel_id", "name", "type"))).alias("channels"))
    dms = A.direct_conversations(t, ok).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("name", "channel_id", "other_user_id"))).alias("dms"))
    invites = I.pending_channel_invitations(t, ok).groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("channel_name", "invitation_id", "inviter_name"))).alias("invitations"))
    roster = A.workspace_roster(t)
    sizes = roster.groupBy("workspace_id").agg(F.count(F.lit(1)).alias("member_count"))
    placed = sequence_within(roster.select("workspace_id", "username", "user_id", "role"), ["workspace_id"],
                             ["username", "user_id"], name="place", key_cols=["workspace_id", "username", "user_id"])
    member_lists = placed.groupBy("workspace_id", F.floor((F.col("place") - 1) / members_per_row).cast("int").alias("part")) \
        .agg(F.sort_array(F.collect_list(F.struct("username", "user_id", "role"))).alias("members"))
    members = ok.select("request_id", "workspace_id").join(sizes, "workspace_id", "left") \
        .join(member_lists, "workspace_id", "left").select("request_id", "part", "member_count", "members")
    ws_struct = F.when(F.col("is_member"), F.struct("workspace_id", "name", "description", "creator_id",
                                                    "created_at"))
    out = (gate.select("request_id", "is_member", ws_struct.alias("workspace"))
           .join(workspaces, "request_id", "left").join(channels, "request_id", "left")
           .join(members, "request_id", "left").join(dms, "request_id", "left")
           .join(invites, "request_id", "left"))
    out = out.withColumn("part", F.coalesce("part", F.lit(0)))
    main = F.col("is_member") & (F.col("part") == 0)

    def listed(name: str) -> Column:
        return F.when(main, F.coalesce(name, F.array().cast(out.schema[name].dataType))).alias(name)

    return out.select(
        "request_id", "part", "is_member", F.when(F.col("part") == 0, F.col("workspace")).alias("workspace"),
        listed("workspaces"), listed("channels"),
        F.when(F.col("is_member"), F.coalesce("member_count", F.lit(0))).cast("long").alias("member_count"),
        "members", listed("dms"), listed("invitations"))
