"""A deliberately naive, one-request-at-a-time model of the application's writes.

It replays a write log in request_id order over plain Python sets and dicts,
exactly as the application would, and serves as the brute-force reference for
the set-based Spark jobs.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import re

import pyarrow.parquet as pq

AS_OF = dt.datetime(2026, 7, 1)
CHANNEL_TYPES = {"public", "private", "direct"}


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def jtrim(s):
    if s is None:
        return None
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def blank(s) -> bool:
    return s is None or jtrim(s) == ""


def new_id(table: str, batch: str, rid: int) -> str:
    h = hashlib.md5(f"{table}\x01{batch}\x01{rid}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"


def norm_channel(name):
    return re.sub(r"[ \t\n\x0b\f\r]+", "-", jtrim(name).lower())


class World:
    def __init__(self, root: str):
        self.users = {u["user_id"]: u for u in load(root, "users")}
        self.emails = {u["email"] for u in self.users.values()}
        self.usernames = {u["username"] for u in self.users.values()}
        self.workspaces = {w["workspace_id"] for w in load(root, "workspaces")}
        self.wm = {(m["workspace_id"], m["user_id"]) for m in load(root, "workspace_memberships")}
        self.wi = load(root, "workspace_invitations")
        self.wi_ids = {i["invitation_id"] for i in self.wi}
        self.open_wi = {(i["workspace_id"], i["invitee_email"]) for i in self.wi
                        if i["status"] == "pending" and i["expiry_at"].replace(tzinfo=None) > AS_OF}
        self.channels = {c["channel_id"]: c for c in load(root, "channels")}
        self.names = {(c["workspace_id"], c["name"]) for c in self.channels.values()}
        self.cm = {(m["channel_id"], m["user_id"]) for m in load(root, "channel_memberships")}
        self.ci = {i["invitation_id"]: dict(i) for i in load(root, "channel_invitations")}
        self.pending_ci = {(i["channel_id"], i["invitee_id"]) for i in self.ci.values() if i["status"] == "pending"}
        self.requests = sorted(load(root, "write_requests"), key=lambda r: r["request_id"])

    def of_kind(self, kind):
        return [r for r in self.requests if r["kind"] == kind]


def post_messages(w: World, batch: str):
    out = []
    for r in w.of_kind("post_message"):
        if (r["workspace_id"], r["actor_id"]) not in w.wm:
            reason = "not_workspace_member"
        elif blank(r["body"]):
            reason = "blank_body"
        elif r["channel_id"] is None:
            reason = "null_value"
        elif r["channel_id"] not in w.channels or r["actor_id"] not in w.users:
            reason = "unknown_reference"
        else:
            reason = None
        ok = reason is None
        out.append((r["request_id"], reason or "accepted",
                    new_id("messages", batch, r["request_id"]) if ok else None,
                    r["channel_id"], r["actor_id"], jtrim(r["body"]) if ok else None))
    return out


def create_workspaces(w: World, batch: str):
    out = []
    for r in w.of_kind("create_workspace"):
        if blank(r["name"]):
            reason = "blank_name"
        elif r["actor_id"] is None:
            reason = "null_value"
        elif r["actor_id"] not in w.users:
            reason = "unknown_reference"
        else:
            reason = None
        ok = reason is None
        wid = new_id("workspaces", batch, r["request_id"]) if ok else None
        if ok:
            w.workspaces.add(wid)
            w.wm.add((wid, r["actor_id"]))
        out.append((r["request_id"], reason or "accepted", wid, jtrim(r["name"]) if ok else None,
                    jtrim(r["description"]) if ok else None, r["actor_id"]))
    return out


def invite_to_workspaces(w: World, batch: str):
    out = []
    for r in w.of_kind("invite_to_workspace"):
        e = None if r["email"] is None else jtrim(r["email"]).lower()
        ws = r["workspace_id"]
        members = any((ws, uid) in w.wm for uid, u in w.users.items() if u["email"] == e)
        if not e:
            reason = "blank_email"
        elif members:
            reason = "member"
        elif (ws, e) in w.open_wi:
            reason = "duplicate"
        elif ws is None or r["actor_id"] is None:
            reason = "null_value"
        elif ws not in w.workspaces or r["actor_id"] not in w.users:
            reason = "unknown_reference"
        else:
            reason = None
        ok = reason is None
        if ok:
            w.open_wi.add((ws, e))
        out.append((r["request_id"], reason or "accepted",
                    new_id("workspace_invitations", batch, r["request_id"]) if ok else None, ws, e))
    return out


def accept_workspace_invitations(w: World, batch: str):
    out = []
    for r in w.of_kind("accept_workspace_invitation"):
        ws, user = r["workspace_id"], r["actor_id"]
        if (ws, user) in w.wm:
            reason = "already_member"
        elif ws is None or user is None:
            reason = "null_value"
        elif ws not in w.workspaces or user not in w.users:
            reason = "unknown_reference"
        else:
            reason = None
        ok = reason is None
        if ok:
            w.wm.add((ws, user))
        out.append((r["request_id"], reason or "accepted", ws, user, ok and r["invitation_id"] in w.wi_ids))
    return out


def create_channels(w: World, batch: str, normalize: bool = True):
    out = []
    for r in w.of_kind("create_channel"):
        ws, creator, raw = r["workspace_id"], r["actor_id"], r["name"]
        member = (ws, creator) in w.wm
        missing = ws not in w.workspaces or creator not in w.users
        if normalize:
            name = None if raw is None else norm_channel(raw)
            ctype = r["channel_type"]
            if not member:
                reason = "not_workspace_member"
            elif blank(raw):
                reason = "blank_name"
            elif ctype not in CHANNEL_TYPES:
                reason = "bad_type"
            elif (ws, name) in w.names:
                reason = "name_taken"
            elif ws is None or creator is None:
                reason = "null_value"
            elif missing:
                reason = "unknown_reference"
            else:
                reason = None
        else:
            name, ctype = raw, "public"
            if not member:
                reason = "not_workspace_member"
            elif raw is None or creator is None or ws is None:
                reason = "null_value"
            elif (ws, name) in w.names:
                reason = "name_taken"
            elif missing:
                reason = "unknown_reference"
            else:
                reason = None
        ok = reason is None
        cid = new_id("channels", batch, r["request_id"]) if ok else None
        if ok:
            w.names.add((ws, name))
            w.channels[cid] = {"channel_id": cid, "workspace_id": ws, "name": name, "type": ctype,
                               "created_at": AS_OF}
            w.cm.add((cid, creator))
        row = (r["request_id"], reason or "accepted", cid, ws, name)
        out.append(row + ((ctype,) if normalize else ()))
    return out


def invite_to_channels(w: World, batch: str):
    out = []
    for r in w.of_kind("invite_to_channel"):
        ch, inviter, invitee = r["channel_id"], r["actor_id"], r["target_id"]
        if (r["workspace_id"], inviter) not in w.wm:
            reason = "not_workspace_member"
        elif (ch, invitee) in w.cm:
            reason = "user_already_member"
        elif (ch, invitee) in w.pending_ci:
            reason = "invitation_pending"
        elif ch is None or invitee is None or inviter is None:
            reason = "null_value"
        elif ch not in w.channels or inviter not in w.users or invitee not in w.users:
            reason = "unknown_reference"
        else:
            reason = None
        ok = reason is None
        if ok:
            w.pending_ci.add((ch, invitee))
        out.append((r["request_id"], reason or "accepted",
                    new_id("channel_invitations", batch, r["request_id"]) if ok else None, ch, invitee))
    return out


def accept_channel_invitations(w: World, batch: str):
    out = []
    for r in w.of_kind("accept_channel_invitation"):
        inv = w.ci.get(r["invitation_id"])
        user = r["actor_id"]
        if inv is not None and inv["invitee_id"] == user and inv["status"] == "pending":
            inv["status"] = "accepted"
            added = (inv["channel_id"], user) not in w.cm
            w.cm.add((inv["channel_id"], user))
            out.append((r["request_id"], "accepted", inv["channel_id"], added))
        else:
            out.append((r["request_id"], "no_pending_invitation", None, None))
    return out


def get_or_create_direct_channels(w: World, batch: str):
    out = []
    for r in w.of_kind("open_direct_channel"):
        ws, a, b = r["workspace_id"], r["actor_id"], r["target_id"]
        if (ws, a) not in w.wm:
            out.append((r["request_id"], "not_workspace_member", None, None))
            continue
        if b is None:
            out.append((r["request_id"], "unknown_reference", None, None))
            continue
        cands = [c for c in w.channels.values()
                 if c["workspace_id"] == ws and c["type"] == "direct"
                 and (c["channel_id"], a) in w.cm and (c["channel_id"], b) in w.cm]
        if cands:
            best = min(cands, key=lambda c: (c["created_at"].replace(tzinfo=None), c["channel_id"]))
            cid, outcome = best["channel_id"], "found"
        elif b not in w.users:
            out.append((r["request_id"], "unknown_reference", None, None))
            continue
        else:
            cid, outcome = new_id("channels", batch, r["request_id"]), "created"
            w.channels[cid] = {"channel_id": cid, "workspace_id": ws, "name": None, "type": "direct",
                               "created_at": AS_OF}
            w.cm.add((cid, a))
            w.cm.add((cid, b))
        n = sum(1 for (c, _) in w.cm if c == cid)
        out.append((r["request_id"], outcome, cid, n))
    return out


def register_users(w: World, batch: str):
    out = []
    for r in w.of_kind("register_user"):
        if r["email"] in w.emails:
            reason = "email_taken"
        elif r["username"] in w.usernames:
            reason = "username_taken"
        elif r["email"] is None or r["username"] is None or r["password_hash"] is None:
            reason = "null_value"
        else:
            reason = None
        ok = reason is None
        uid = new_id("users", batch, r["request_id"]) if ok else None
        if ok:
            w.emails.add(r["email"])
            w.usernames.add(r["username"])
            w.users[uid] = {"user_id": uid, "email": r["email"], "username": r["username"]}
        out.append((r["request_id"], reason or "accepted", uid, r["email"], r["username"],
                    (r["nickname"] is not None) if ok else None))
    return out


KINDS = {
    "register_user": register_users, "create_workspace": create_workspaces,
    "invite_to_workspace": invite_to_workspaces, "accept_workspace_invitation": accept_workspace_invitations,
    "create_channel": create_channels, "open_direct_channel": get_or_create_direct_channels,
    "invite_to_channel": invite_to_channels, "accept_channel_invitation": accept_channel_invitations,
    "post_message": post_messages,
}


class MixedReplay:
    """The whole log, all kinds in request_id order; ``outcomes`` by request, ``tables()`` afterwards."""

    def __init__(self, root: str, batch: str, requests: list[dict] | None = None):
        self.w = w = World(root)
        self.creators = {x["workspace_id"]: x["creator_id"] for x in load(root, "workspaces")}
        self.messages = {m["message_id"]: (m["channel_id"], m["sender_id"]) for m in load(root, "messages")}
        self.gone_channels, self.gone_users, self.outcomes = set(), set(), {}
        for r in sorted(requests or w.requests, key=lambda r: r["request_id"]):
            w.requests = [r]
            if r["kind"] in KINDS:
                outcome = KINDS[r["kind"]](w, batch)[0][1]
                if outcome in ("accepted", "created"):
                    self.remember(r, batch)
            else:
                outcome = self.delete(r["kind"], r["target_id"])
            self.outcomes[r["request_id"]] = outcome

    def remember(self, r: dict, batch: str):
        """Details of accepted requests that only later deletions and acceptances look at."""
        w, rid, actor = self.w, r["request_id"], r["actor_id"]
        if r["kind"] == "create_workspace":
            self.creators[new_id("workspaces", batch, rid)] = actor
        elif r["kind"] in ("create_channel", "open_direct_channel"):
            w.channels[new_id("channels", batch, rid)]["creator_id"] = actor
        elif r["kind"] == "invite_to_workspace":
            w.wi.append({"invitation_id": new_id("workspace_invitations", batch, rid), "inviter_id": actor,
                         "workspace_id": r["workspace_id"], "invitee_email": jtrim(r["email"]).lower(),
                         "status": "pending", "expiry_at": AS_OF + dt.timedelta(7)})
        elif r["kind"] == "accept_workspace_invitation":
            for i in w.wi:
                if i["invitation_id"] == r["invitation_id"] and i["invitation_id"] is not None:
                    i["status"] = "accepted"
            self.refresh()
        elif r["kind"] == "invite_to_channel":
            w.ci[new_id("channel_invitations", batch, rid)] = {
                "channel_id": r["channel_id"], "inviter_id": actor, "invitee_id": r["target_id"], "status": "pending"}
        elif r["kind"] == "accept_channel_invitation":
            self.refresh()
        elif r["kind"] == "post_message":
            self.messages[new_id("messages", batch, rid)] = (r["channel_id"], actor)

    def refresh(self):
        w = self.w
        w.emails = {u["email"] for u in w.users.values()}
        w.usernames = {u["username"] for u in w.users.values()}
        w.names = {(c["workspace_id"], c["name"]) for c in w.channels.values()}
        w.wi_ids = {i["invitation_id"] for i in w.wi}
        w.open_wi = {(i["workspace_id"], i["invitee_email"]) for i in w.wi
                     if i["status"] == "pending" and i["expiry_at"].replace(tzinfo=None) > AS_OF}
        w.pending_ci = {(i["channel_id"], i["invitee_id"]) for i in w.ci.values() if i["status"] == "pending"}

    def delete(self, kind: str, target: str | None) -> str:
        w = self.w
        if target is None:
            return "null_value"
        if kind == "delete_user":
            if target not in w.users:
                return "unknown"
            if (target in self.creators.values() or any(c["creator_id"] == target for c in w.channels.values())
                    or any(i["inviter_id"] == target for i in w.wi)
                    or any(target in (i["inviter_id"], i["invitee_id"]) for i in w.ci.values())):
                return "refused"
            del w.users[target]
            self.gone_users.add(target)
            w.wm = {m for m in w.wm if m[1] != target}
            w.cm = {m for m in w.cm if m[1] != target}
        elif kind == "delete_workspace":
            if target not in w.workspaces:
                return "unknown"
            w.workspaces.remove(target)
            del self.creators[target]
            w.wm = {m for m in w.wm if m[0] != target}
            w.wi = [i for i in w.wi if i["workspace_id"] != target]
            self.drop_channels({c for c, row in w.channels.items() if row["workspace_id"] == target})
        else:
            if target not in w.channels:
                return "unknown"
            self.drop_channels({target})
        self.refresh()
        return "deleted"

    def drop_channels(self, gone: set[str]):
        w = self.w
        self.gone_channels |= gone
        w.channels = {c: row for c, row in w.channels.items() if c not in gone}
        w.cm = {m for m in w.cm if m[0] not in gone}
        w.ci = {k: i for k, i in w.ci.items() if i["channel_id"] not in gone}

    def tables(self) -> dict[str, set]:
        w = self.w
        return {
            "users": {(u,) for u in w.users},
            "workspaces": {(x,) for x in w.workspaces},
            "workspace_memberships": w.wm,
            "workspace_invitations": {(i["invitation_id"], i["status"]) for i in w.wi},
            "channels": {(c, row["name"]) for c, row in w.channels.items()},
            "channel_memberships": w.cm,
            "channel_invitations": {(k, i["status"]) for k, i in w.ci.items()},
            "messages": {(m, c, None if s in self.gone_users else s) for m, (c, s) in self.messages.items()
                         if c not in self.gone_channels},
        }
