"""Column expressions for the text rules of the chat application.

All helpers return Spark ``Column`` expressions built from built-in functions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The application trims like Java's String.trim(): every character from U+0000 to
# U+0020 at either end. A no-break space (U+00A0) is not trimmed.
JAVA_TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# ASCII white space as the application's regular expression \s sees it:
# space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; NULL stays NULL."""
    return F.btrim(col_(c), F.lit(JAVA_TRIM_CHARS))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or empty after ``java_trim``."""
    t = java_trim(c)
    return t.isNull() | (F.length(t) == 0)


def normalize_email(c: Column | str) -> Column:
    """Invitation e-mail form: trimmed and lower-cased."""
    return F.lower(java_trim(c))


def normalize_channel_name(c: Column | str) -> Column:
    """Channel name form: trimmed, lower-cased, ASCII white-space runs become '-'."""
    return F.regexp_replace(F.lower(java_trim(c)), ASCII_SPACE_RUN, "-")


def keyword_pattern(keyword: Column | str) -> Column:
    """The LIKE pattern for a search keyword, or NULL when it is blank.

    The keyword is trimmed and wrapped in '%' without escaping, so '%' and '_'
    inside it stay wildcards, and a backslash makes the next character literal
    (a trailing backslash therefore makes the closing '%' literal). Spark's LIKE
    rejects a backslash before an ordinary character, so such a pair is reduced
    to the character itself, which is what it means.
    """
    kw = java_trim(keyword)
    wrapped = F.concat(F.lit("%"), F.lower(kw), F.lit("%"))
    cleaned = F.regexp_replace(wrapped, r"(?s)(\\[\\%_])|\\(.)", "$1$2")
    return F.when(kw.isNull() | (F.length(kw) == 0), F.lit(None)).otherwise(cleaned)


def keyword_literal(keyword: Column | str) -> Column:
    """The lower-cased trimmed keyword when it has no wildcard or escape, else NULL."""
    kw = F.lower(java_trim(keyword))
    return F.when(~kw.rlike(r"[%_\\]") & (F.length(kw) > 0), kw)


def pattern_anchor(pattern: Column | str) -> Column:
    """The longest piece of a LIKE pattern that holds no wildcard or backslash.

    Every body the pattern matches contains this piece literally, so a cheap
    substring test on it can reject rows before the pattern is compiled.
    """
    pieces = F.split(col_(pattern), r"[%_\\]")
    best = F.array_max(F.transform(pieces, lambda x: F.struct(F.length(x).alias("n"), x.alias("s"))))
    return best["s"]


def body_matches(body: Column | str, pattern: Column | str, literal: Column | str,
                 anchor: Column | str | None = None) -> Column:
    """Case-insensitive containment of the keyword in ``body``.

    Keywords without wildcards use a plain substring test; the others use LIKE
    with '\\' as the escape character, behind the substring test on the
    pattern's ``anchor`` when one is given (LIKE with a per-row pattern compiles
    it per row, so most rows are better rejected before that).
    """
    b = F.lower(col_(body))
    lit_kw = col_(literal)
    like = F.like(b, col_(pattern), F.lit("\\"))
    if anchor is not None:
        like = F.when(b.contains(col_(anchor)), like).otherwise(F.lit(False))
    return F.when(lit_kw.isNotNull(), b.contains(lit_kw)).otherwise(like)


def new_id(*parts: Column | str) -> Column:
    """A deterministic UUID-shaped id: the md5 of the parts, in 8-4-4-4-12 layout.

    Deterministic ids let parent and child rows written by separate actions agree,
    and stay stable when a task is retried.
    """
    h = F.md5(F.concat_ws("\u0001", *[col_(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
        F.substring(h, 17, 4), F.substring(h, 21, 12),
    )


def utc_label(ts: Column | str, fmt: str) -> Column:
    """The part ``fmt`` of an instant's UTC wall clock ``yyyy-MM-dd HH:mm:ss``.

    It is cut from the text of a zone-free time counted from 1970, so the session
    time zone and its clock changes play no part.
    """
    since_1970 = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(col_(ts)).cast("decimal(18,6)"))
    wall_clock = (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970).cast("string")
    return F.substring(wall_clock, "yyyy-MM-dd HH:mm:ss".index(fmt) + 1, len(fmt))


def initial(c: Column | str) -> Column:
    """The first character, upper-cased; NULL for NULL or empty text."""
    first = F.substring(col_(c), 1, 1)
    return F.when(F.length(first) > 0, F.upper(first))


def join_key(*cols: str) -> Column:
    """Key values joined with '/', the row key used by audit findings."""
    return F.concat_ws("/", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]) if len(cols) > 1 \
        else F.col(cols[0]).cast("string")
