"""Find and mask personal data: exact patterns first, then a learned tagger.

E-mail addresses, IP addresses, payment cards and phone numbers in their usual
notation are found by pattern. A conditional random field, trained on the small
labelled list beside this module, adds what is written another way, such as
"name at example dot com" or a phone number without a country code.
"""

from __future__ import annotations

import functools
import importlib.resources
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .crf import ChainTagger
from .units import SPACES, by_size, split_units

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look-behind spares a retry at every digit of a long number; it excludes no match.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
Span = tuple[int, int, str]


def luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches, found from each @ outwards so that long words cost linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        match = _DOMAIN.match(text, at + 1) if begin < at else None
        if match:
            yield begin, match.end(), "email"
            done = match.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, by start and then kind; offsets in code points."""
    spans = list(_emails(text)) if "@" in text else []
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in match[0].split(".")):
            spans.append((*match.span(), "ip"))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if len(match[0]) >= 14 else ""
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((*match.span(), "card"))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in match[0]) <= 15:
            spans.append((*match.span(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def labelled_lines(text: str) -> list[tuple[str, list[Span]]]:
    """Lines and spans of a labelled list: ``[kind words]`` marks a span, # a comment."""
    found = []
    mark = re.compile(rf"\[({'|'.join(KINDS)}) ((?:\[\w+\]|[^\]])+)\]")
    for line in text.splitlines():
        if line and not line.startswith("#"):
            plain, spans, last = "", [], 0
            for m in mark.finditer(line):
                plain += line[last:m.start()]
                spans.append((len(plain), len(plain) + len(m[2]), m[1]))
                plain, last = plain + m[2], m.end()
            found.append((plain + line[last:], spans))
    return found


def train_tagger(examples: list[tuple[str, list[Span]]]) -> ChainTagger:
    """A tagger of the four kinds from labelled lines; words that recur in spans are cues."""
    lines, inside = [], {}
    for text, spans in examples:
        words, tags = [], []
        for m in _WORD.finditer(text):
            kind = next((k for a, b, k in spans if a < m.end() and m.start() < b), None)
            words.append(m[0])
            tags.append(1 + KINDS.index(kind) if kind else 0)
            plain = m[0].strip(".,:;!?()[]").lower()
            if plain.isalpha() and (kind or any(b > m.end() > a - 12 for a, b, _ in spans)):
                inside[plain] = inside.get(plain, 0) + 1
        lines.append((words, tags))
    cues = frozenset(w for w, n in inside.items() if n > 1)
    return ChainTagger(["", *KINDS], cues).fit(lines)


@functools.cache
def default_tagger() -> ChainTagger:
    listed = importlib.resources.files(__package__).joinpath("pii_examples.txt").read_text(encoding="utf-8")
    return train_tagger(labelled_lines(listed))


def _plausible(words: str, kind: str) -> bool:
    """An exact check of what the tagger proposes, to leave ordinary numbers alone."""
    digits = re.sub(r"[^0-9]", "", words)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        dated = re.fullmatch(r"[0-9]{4}[-./][0-9]{1,2}[-./][0-9]{1,2}|[0-9]{1,2}[-./][0-9]{1,2}[-./][0-9]{2,4}", words)
        return 7 <= len(digits) <= 15 and not dated and re.search(r"[^0-9]", words.strip("().-")) is not None
    if kind == "ip":
        return re.match(r"[0-9]{1,3}(\.[0-9]{1,3}){3}(?![0-9.])", words) is not None
    return re.search(r"(?i)\bat\b.+\bdot\b|@", words) is not None


def tagged_spans(texts: pa.Array, tagger: ChainTagger) -> list[list[Span]]:
    """The tagger's spans of each text.

    All words are scored at once, by distinct word. Lines in which tag 0 leads by
    the tagger's plain margin everywhere hold no span and are not decoded.
    """
    spans: list[list[Span]] = [[] for _ in texts]
    units = split_units(texts)
    vocabulary = units.vocabulary.to_pylist()
    words = [u.strip(SPACES).decode() for u in vocabulary]
    filled = np.fromiter(map(bool, words), bool, len(words))[units.codes]
    codes = units.codes[filled]
    if not len(codes):
        return spans
    first = np.concatenate([[0], np.cumsum(filled)])[units.first]
    breaks = np.fromiter((b"\n" in u for u in vocabulary), bool, len(words))[codes]
    breaks[first[:-1][np.diff(first) > 0]] = True
    parts = tagger.word_scores(words)
    scores, inner = parts[codes, 0], ~breaks[1:, None]
    scores[1:] += parts[codes[:-1], 1] * inner
    scores[:-1] += parts[codes[1:], 2] * inner
    near = scores[:, 1:].max(axis=1) - scores[:, 0] >= -tagger.plain_margin() - 1e-3
    begins = np.flatnonzero(breaks)
    ends = np.append(begins[1:], len(codes))
    open_ = np.flatnonzero(np.logical_or.reduceat(near, begins))
    located: dict[int, list[re.Match]] = {}
    for line, tags in zip(open_, tagger.decode([scores[begins[i]:ends[i]] for i in open_])):
        if not tags.any():
            continue
        i = int(np.searchsorted(first, begins[line], side="right")) - 1
        text = texts[i].as_py()
        if i not in located:
            located[i] = list(_WORD.finditer(text))
        place = begins[line] - first[i]
        bounds = np.flatnonzero(np.diff(tags, prepend=-1, append=-1)).tolist()
        for a, b in zip(bounds[:-1], bounds[1:]):
            if tags[a]:
                kind = KINDS[tags[a] - 1]
                begin, end = located[i][place + a].start(), located[i][place + b - 1].end()
                while end > begin and text[end - 1] in ".,:;!?*%$&#\"'":
                    end -= 1
                if _plausible(text[begin:end], kind):
                    spans[i].append((begin, end, kind))
    return spans


def find_spans(texts: pa.Array, tagger: ChainTagger) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """(text, pattern spans, all spans) of each text. Tagged spans never overlap pattern spans."""
    for part in by_size(texts):
        for text, tagged in zip(part.to_pylist(), tagged_spans(part, tagger)):
            base = pattern_spans(text := text or "")
            more = [s for s in tagged if not any(a < s[1] and s[0] < b for a, b, _ in base)]
            yield text, base, sorted(base + more, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with every span, or run of overlapping spans, replaced by its kind in brackets."""
    parts, done = [], 0
    for begin, end, kind in spans:
        if begin >= done:
            parts += [text[done:begin], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(text: Column, tagger: ChainTagger | None = None) -> Column:
    """struct(base, spans, masked): spans as ``array<struct<start, end, kind>>``, offsets in
    code points, and the text with them masked. A null text counts as empty."""
    tagger = tagger or default_tagger()
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    @F.arrow_udf("""struct<base:array<struct<start:long,end:long,kind:string>>,
        spans:array<struct<start:long,end:long,kind:string>>,masked:string>""")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            base, spans, masked = [], [], []
            for text, fixed, every in find_spans(texts, tagger):
                base.append([{"start": a, "end": b, "kind": k} for a, b, k in fixed])
                spans.append([{"start": a, "end": b, "kind": k} for a, b, k in every])
                masked.append(mask(text, every) if every else text)
            yield pa.StructArray.from_arrays(
                [pa.array(base, span), pa.array(spans, span), pa.array(masked, pa.string())], ["base", "spans", "masked"])

    return find(text)


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of personal-data spans of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found")) \
        .select("doc_id", F.col("found.base").alias("base"), F.col("found.spans").alias("all"))

    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{kind}')) AS BIGINT)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("`all`").alias("spans"))
