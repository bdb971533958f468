"""Column expressions shared by the jobs.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation with no Python in the per-row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for trimming and splitting text: the Unicode White_Space set
# (which includes the non-breaking space), via Java's UNICODE_CHARACTER_CLASS.
_WS_RUN = r"(?U)\s+"
_WS_EDGES = r"(?U)^\s+|\s+$"

_TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fraction(seed: int, *cols: str | Column) -> Column:
    """A uniform number in [0, 1) that depends only on ``seed`` and the key columns.

    The first 32 bits of md5("seed:k1:k2...") scaled to [0, 1).  It is the same on
    any cluster, partitioning or row order, so train/test splits are reproducible,
    and equal keys always fall on the same side.
    """
    parts = [F.lit(str(seed))] + [col_of(c).cast("string") for c in cols]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def split_side(seed: int, test_share: float, *cols: str | Column, first: str = "train") -> Column:
    """'test' for a ``test_share`` of keys and 'train' for the rest.

    ``first`` names the side that takes the low end of the unit interval, so a
    20/80 split with the test part drawn first is ``first="test"``.
    """
    u = split_fraction(seed, *cols)
    if first == "test":
        return F.when(u < test_share, "test").otherwise("train")
    return F.when(u < 1.0 - test_share, "train").otherwise("test")


def trim_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, including non-breaking spaces."""
    return F.regexp_replace(col_of(c), _WS_EDGES, "")


def normalize_text(c: str | Column) -> Column:
    """Trim, lower-case and delete every comma and full stop; nothing else changes."""
    return F.translate(F.lower(trim_ws(c)), ",.", "")


def ws_tokens(c: str | Column) -> Column:
    """Split on runs of white space and drop empty tokens (order and repeats kept)."""
    return F.array_remove(F.split(col_of(c), _WS_RUN), "")


def space_tokens(c: str | Column, keep_empty: bool) -> Column:
    """Split on each single space.

    With ``keep_empty`` the empty words between consecutive spaces are kept (as a
    word count over raw text does), after removing trailing spaces; an empty text
    gives no word.  Without it, empty tokens are dropped.
    """
    text = F.rtrim(col_of(c)) if keep_empty else col_of(c)
    parts = F.split(text, " ", -1)
    if keep_empty:
        return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(parts)
    return F.array_remove(parts, "")


def parse_ntz(c: str | Column) -> Column:
    """Parse 'YYYY-MM-DD HH:MM:SS' or 'YYYY/MM/DD HH:MM' (seconds 0) as a zone-less timestamp.

    Anything else, including impossible dates, gives null.
    """
    s = col_of(c)
    full = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)$"
    short = r"^(\d{4})/(\d{2})/(\d{2}) (\d{2}):(\d{2})$"

    def build(pattern: str, with_seconds: bool) -> Column:
        g = [F.regexp_extract(s, pattern, i).cast("int") for i in range(1, 6)]
        sec = F.regexp_extract(s, pattern, 6).cast("int") if with_seconds else F.lit(0)
        return F.try_make_timestamp_ntz(g[0], g[1], g[2], g[3], g[4], sec)

    return (
        F.when(s.rlike(full), build(full, True))
        .when(s.rlike(short), build(short, False))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


#: The last millisecond of the year 9999, where the timestamp range ends.
LAST_MILLIS = 253_402_300_799_999


def parse_epoch_or_text_utc(c: str | Column) -> Column:
    """Unix milliseconds when the text is all digits, else 'YYYY-MM-DD HH:MM:SS' read as UTC."""
    s = col_of(c)
    number = s.try_cast("bigint")
    millis = F.when(number <= LAST_MILLIS, F.timestamp_millis(number))
    text = F.try_to_timestamp(F.concat(s, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return (
        F.when(s.rlike(r"^[0-9]+$"), millis)
        .when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), text)
        .otherwise(F.lit(None).cast("timestamp"))
    )


def array_dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two numeric arrays, in double precision."""
    prods = F.zip_with(col_of(a), col_of(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def array_norm(a: str | Column) -> Column:
    return F.sqrt(array_dot(a, a))


def to_double_array(c: str | Column) -> Column:
    return F.transform(col_of(c), lambda x: x.cast("double"))


def format_sequence(c: str | Column) -> Column:
    """Render a sequence of item sets as '<(a|b), (c)>'."""
    steps = F.transform(col_of(c), lambda s: F.concat(F.lit("("), F.array_join(s, "|"), F.lit(")")))
    return F.concat(F.lit("<"), F.array_join(steps, ", "), F.lit(">"))


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null (no error under ANSI mode)."""
    return F.try_divide(num, den)
