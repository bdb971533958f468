"""Secrets in texts: known forms by pattern, unknown ones by the entropy of their characters.

Everything is an expression over the text column, so Spark runs it without
Python.  Patterns find assignments, access keys and hexadecimal keys.  The
entropy method then looks at every other long run of key characters: a window
slides over it while the counts of its characters are kept up to date, and the
run is reported if the Shannon entropy of some window is as high as its
character class has in random keys.  The allow-list silences only the windows it
covers, so a key is found wherever it stands in a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import documents

#: Known forms in the order that breaks ties: name, pattern, and the group that needs so many characters.
FORMS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
ENTROPY = "entropy"
#: Characters of the sliding window.
WINDOW = 20
#: Runs that hold a window.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Parts of a run, each with all windows that start in its first 981 characters; long runs take time in proportion.
PARTS = r"(?=(.{20,1000})).{1,981}"
#: Character classes with the entropy, in bits per character, that a window must reach.
CLASSES = ((r"^[0-9]+$", 99.0), (r"^[0-9a-fA-F-]+$", 3.1), (r"^[A-Za-z0-9+/_=-]+$", 3.7))
#: Not secret wherever they stand in a run: identifiers of the 8-4-4-4-12 form and placeholders.
ALLOWED = (
    r"(?i)(?<![0-9a-f])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-f])|example|placeholder|changeme|xxxx"
)
#: Windows on paths and hyphenated names of plain words and numbers.
PLAIN = r"^(?=.*[/_-])([A-Za-z]+|[0-9]+)?([/_-]+([A-Za-z]+|[0-9]+))*[/_-]*$"


_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,found:string>>"


def _spans(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Array of spans of all matches with ``least`` characters in ``group``, leftmost first.

    The text between the matches gives their positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"))
    none = F.array().cast(_SPANS)

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["found"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            pair["found"].alias("found"),
        )
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])
    return F.when(text.rlike(pattern), F.filter(
        spans, lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least
    )).otherwise(none)


def _random_window(part: Column, window: int = WINDOW) -> Column:
    """Does some window of ``part`` reach the entropy of its character class, and is no plain path?

    Over the counts n of a window's characters, the entropy is log2(window) less
    the sum of n log2 n divided by the window.  Moving on changes that sum for
    two characters only: the one that leaves and the one that enters.
    """
    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def times(letter: Column, some: Column) -> Column:
        return F.length(some) - F.length(F.replace(some, letter, F.lit("")))

    def needed(covered: Column) -> Column:
        bits = F.lit(None).cast("double")
        for pattern, least in reversed(CLASSES):
            bits = F.when(covered.rlike(pattern), F.lit(least)).otherwise(bits)
        return bits

    lowest = min(bits for _, bits in CLASSES)

    def step(state: Column, at: Column) -> Column:
        enters, full = F.substring(part, at, F.lit(1)), at > window
        leaves = F.substring(part, at - window, F.lit(1))
        before = F.substring(part, F.greatest(F.lit(1), at - window), F.least(F.lit(window), at - 1))
        stays = F.when(full, F.substring(before, F.lit(2), F.lit(window))).otherwise(before)
        out, into = times(leaves, before), times(enters, stays)
        total = state["sum"] + term(into + 1) - term(into) + F.when(full, term(out - 1) - term(out)).otherwise(0.0)
        return F.struct(total.alias("sum"), (state["found"] | reaches(state["last"], state["sum"])).alias("found"),
                        at.alias("last"))

    def reaches(last: Column, total: Column) -> Column:
        """For the window that ends at ``last``."""
        covered = F.substring(part, last - window + 1, F.lit(window))
        bits = F.log2(F.lit(float(window))) - total / window
        return F.when((last >= window) & (bits >= lowest), (bits >= needed(covered)) & ~covered.rlike(PLAIN)).otherwise(
            F.lit(False))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(False).alias("found"), F.lit(0).alias("last"))
    steps = F.sequence(F.lit(1), F.length(part))
    return F.aggregate(steps, start, step, lambda s: s["found"] | reaches(s["last"], s["sum"]))


def _looks_random(run: Column) -> Column:
    """Does the run hold a random key outside what is allowed?"""
    rest = F.regexp_replace(run, ALLOWED, "-" * WINDOW)
    return F.exists(F.regexp_extract_all(rest, F.lit(PARTS), F.lit(1)), lambda part: _random_window(part))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``id_col`` and ``secrets`` for every row.

    ``secrets`` is an array of (start, rank, end, kind, found) in order of start
    and then of kind: assign, access, hex, entropy.  Positions count code points
    and the end is exclusive.  Matches of one kind do not overlap, and a run that
    touches a known form is not reported again for its entropy.  A null or empty
    text has none; other columns are ignored and repeated rows stay.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    known = [_spans(text, kind, rank, *form) for rank, (kind, form) in enumerate(FORMS.items())]
    rows = rows.select(id_col, "text", F.concat(*known).alias("known"))
    runs = F.filter(_spans(text, ENTROPY, len(FORMS), CANDIDATE), lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    rows = rows.select(id_col, "known", F.filter(runs, lambda s: _looks_random(s["found"])).alias("random"))
    return rows.select(id_col, F.sort_array(F.concat("known", "random")).alias("secrets"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per known form, a digest of their spans, and all spans."""
    secrets = F.col("secrets")
    kinds = F.transform(secrets, lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in FORMS
    ]
    known = F.filter(secrets, lambda s: s["kind"] != ENTROPY)
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(secrets).alias("spans")
    )
