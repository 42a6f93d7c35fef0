"""Null-preserving text helpers shared by every parser.

All helpers return Spark Columns built from JVM built-ins, so they stay
inside whole-stage code generation.  Regex patterns use Java syntax with
the UNIX_LINES flag ``(?d)`` so that ``.`` stops only at ``\\n`` and
``\\z`` for the true end of text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when trimming: the Unicode White_Space set
# (tab to carriage return, space, next line, no-break space, ogham space,
# en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space).
WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Sentinel for a NULL element inside a surrogate-key tuple.
NULL_TOKEN = "\u0000"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_trim(c: Column | str) -> Column:
    """Trim every Unicode whitespace character from both ends."""
    return F.btrim(col(c), F.lit(WHITESPACE))


def non_blank(c: Column | str) -> Column:
    """True when the value is not NULL and not empty after trimming."""
    c = col(c)
    return c.isNotNull() & (ws_trim(c) != F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """NULL for a NULL or blank value, otherwise the value unchanged."""
    c = col(c)
    return F.when(non_blank(c), c)


def extract(c: Column | str, pattern: str, group: int = 1) -> Column:
    """First match's capture group, or NULL when nothing matches.

    Spark's ``regexp_extract`` gives ``''`` on a miss; guarding it with
    ``rlike`` keeps a miss NULL so ``coalesce`` can fall through, while a
    real empty capture stays ``''``.
    """
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def strip_footnotes(c: Column | str) -> Column:
    """Remove every shortest ``[...]`` span, such as ``[ 3 ]`` or ``[c]``."""
    return F.regexp_replace(col(c), r"(?d)\[.*?\]", "")


def clean_text(c: Column | str) -> Column:
    """Footnotes removed, then trimmed."""
    return ws_trim(strip_footnotes(c))


def surrogate_key(*cols: Column | str) -> Column:
    """Deterministic text key of a tuple of values.

    Each value is cast to text and written as ``<length>:<text>``, with a
    NUL token for NULL, and the encodings are joined and hashed with MD5.
    Length prefixes make the encoding injective, so different tuples
    (including ones that differ only by NULL versus a value) get
    different keys, up to hash collisions.
    """
    parts = []
    for c in cols:
        s = col(c).cast("string")
        parts.append(
            F.when(s.isNull(), F.lit(NULL_TOKEN)).otherwise(F.concat(F.length(s).cast("string"), F.lit(":"), s))
        )
    return F.md5(F.concat_ws("|", *parts))


def format_mmss(seconds: Column | str) -> Column:
    """Whole seconds as ``m:ss`` with unbounded minutes; ``''`` for NULL or negative."""
    s = col(seconds)
    whole = F.floor(s).cast("long")
    return F.when(s.isNull() | (s < 0), F.lit("")).otherwise(
        F.format_string("%d:%02d", F.floor(whole / 60).cast("long"), F.pmod(whole, F.lit(60)))
    )


def format_count(c: Column | str) -> Column:
    """Truncated integer with thousands separators; ``''`` for NULL."""
    return F.coalesce(F.format_number(col(c).cast("long"), 0), F.lit(""))


def location_label(city: Column | str, state: Column | str, country: Column | str) -> Column:
    """Trimmed non-blank parts joined by ``', '``; ``''`` when none."""
    parts = [F.when(non_blank(p), ws_trim(p)) for p in (col(city), col(state), col(country))]
    return F.concat_ws(", ", *parts)


def title_case(c: Column | str) -> Column:
    """Capitalise the first letter after the start, whitespace or punctuation.

    An apostrophe does not start a new word (``o'reilly`` gives
    ``O'reilly``); every other letter is lower-cased.  The text is split
    just before each character that begins a word, each piece gets its
    first character upper-cased, and the pieces are joined again.
    """
    lowered = F.lower(col(c))
    pieces = F.split(lowered, r"(?<=[^\p{L}\p{N}'’])")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )
