"""Finding secrets in texts: known formats, and strings that look random.

Known formats are found by their patterns.  Strings of other kinds are found
by the Shannon entropy of their characters in a sliding window, for each
character class with its own limit.  Character counts follow the window: each
step takes one character out and one in.  An allow-list then drops what is
known to be harmless.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A known format; the text of ``group`` must have ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", "[0-9a-f]{32,}", 0, 32),
)

WINDOW = 20


@dataclass(frozen=True)
class CharacterClass:
    """Characters of one encoding, and the bits of entropy for each character
    from which a window counts as random."""

    characters: str
    pattern: str
    bits: float


CLASSES = (
    CharacterClass("0123456789abcdefABCDEF", "[0-9A-Fa-f]{%d,}" % WINDOW, 3.0),
    CharacterClass("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-",
                   "[A-Za-z0-9+/_=-]{%d,}" % WINDOW, 3.8),
)

#: Random-looking strings that are no secrets: numbers, words without a digit in
#: one case, UUIDs, and paths of words.
ALLOWED = (
    r"^[0-9_=-]+$",
    r"^[A-Z]?[a-z]+$|^[A-Z]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^[a-z]*([/_=+-][a-z]*)+$",
)

#: Words of documentation examples.  No window reaches into one, but what stands beside
#: it is still looked at.
HARMLESS = ("example", "placeholder", "changeme", "xxxx")

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches with their places in characters.

    An array of ``start, end, match, part``, where ``part`` is the ``group``.
    The text between matches, from splitting at them, gives their places.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.arrays_zip(between.alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + x["gap"]
        return F.struct((at + F.length(x["match"])).alias("at"),
                        F.concat(state["starts"], F.array(at)).alias("starts"))

    matches = F.filter(found, lambda x: x["match"].isNotNull())
    starts = F.aggregate(matches, start, step, lambda s: s["starts"])
    placed = F.zip_with(starts, matches, lambda at, x: F.struct(
        at.alias("start"), (at + F.length(x["match"])).alias("end"), x["match"].alias("match"),
        x["part"].alias("part")))
    return F.when(text.rlike(pattern), placed).otherwise(
        F.array().cast("array<struct<start:int,end:int,match:string,part:string>>"))


def _gain(n: Column) -> Column:
    """Change of the sum of ``n log2 n`` when a count grows to ``n``."""
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))
    return term(n) - term(n - 1)


def _place(kind: CharacterClass, character: Column) -> Column:
    """Number of the character in its class, from 1."""
    return F.position(character, F.lit(kind.characters))


def without_harmless(text: Column) -> Column:
    """``text`` with blanks in place of the ``HARMLESS`` words."""
    for word in HARMLESS:
        text = F.regexp_replace(text, f"(?i){word}", " " * len(word))
    return text


def random_stretch(text: Column, kind: CharacterClass, window: int = WINDOW) -> Column:
    """``first, last`` character (from 1) of the windows in ``text`` whose
    entropy reaches the limit of ``kind``; 0 where none does.

    The text is taken apart once, so the time grows with its length.  A window has
    characters of ``kind`` only.
    """
    size = len(kind.characters)
    start = F.struct(F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).alias("at"), F.lit(0).alias("run"), F.lit(0).alias("first"),
                     F.lit(0).alias("last"))
    characters = F.split(text, "")
    # each character with the one that leaves the window when it enters
    steps = F.slice(F.arrays_zip(characters.alias("into"), F.concat(
        F.array_repeat(F.lit(""), window), characters).alias("out")), F.lit(1), F.length(text))

    def step(s: Column, x: Column) -> Column:
        enters = _place(kind, x["into"])
        leaves = F.when(x["out"] == "", 0).otherwise(_place(kind, x["out"]))
        out = F.when(leaves > 0, F.get(s["counts"], leaves - 1)).otherwise(F.lit(0))
        into = F.when(enters > 0, F.get(s["counts"], enters - 1) - (enters == leaves).cast("int")
                      + 1).otherwise(F.lit(0))
        total = s["total"] - _gain(out) + _gain(into)
        counts = F.when(enters == leaves, s["counts"]).otherwise(F.transform(
            s["counts"], lambda n, k: n + (k == enters - 1).cast("int") - (k == leaves - 1).cast("int")))
        at, run = s["at"] + 1, F.when(enters > 0, s["run"] + 1).otherwise(0)
        high = (run >= window) & (F.lit(math.log2(window)) - total / window >= kind.bits)
        return F.struct(counts.alias("counts"), total.alias("total"), at.alias("at"), run.alias("run"),
                        F.when(high & (s["first"] == 0), at - window + 1).otherwise(s["first"])
                        .alias("first"), F.when(high, at).otherwise(s["last"]).alias("last"))

    return F.aggregate(steps, start, step, lambda s: F.struct(s["first"], s["last"]))


def _span(start: Column, rank: int, end: Column, kind: str) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                    F.lit(kind).alias("kind"))


def _known(text: Column, rank: int) -> Column:
    rule = RULES[rank]
    passing = F.filter(located(text, rule.pattern, rule.group),
                       lambda x: F.length(x["part"]) >= rule.least)
    return F.transform(passing, lambda x: _span(x["start"], rank, x["end"], rule.kind))


def _random(text: Column, kind: CharacterClass) -> Column:
    strings = F.filter(located(text, kind.pattern), lambda x: ~F.array_contains(
        F.array(*[x["match"].rlike(p) for p in ALLOWED]), True))
    spans = F.transform(strings, lambda x: F.struct(
        x["start"].alias("at"), random_stretch(without_harmless(x["match"]), kind).alias("hit")))
    return F.transform(
        F.filter(spans, lambda x: x["hit"]["last"] > 0),
        lambda x: _span(x["at"] + x["hit"]["first"] - 1, len(RULES),
                        x["at"] + x["hit"]["last"], "entropy"))


def known_spans(text: Column) -> Column:
    """Spans of the known formats, by start and then in the order of ``RULES``."""
    return F.array_sort(F.concat(*[_known(text, k) for k in range(len(RULES))])).cast(SPANS)


def random_spans(text: Column) -> Column:
    """Spans of random-looking strings that the allow-list doesn't name."""
    return F.array_distinct(F.concat(*[_random(text, kind) for kind in CLASSES])).cast(SPANS)


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, known, spans`` for each row of ``docs``.

    Both are arrays of ``start, rank, end, kind`` with places in characters,
    the end exclusive.  ``known`` has the known formats; ``spans`` has these
    and the random-looking strings that no known one overlaps.  A NULL or empty
    text has none.  Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", known_spans(text).alias("known"), random_spans(text).alias("odd"))
    new = F.filter("odd", lambda x: ~F.exists("known", lambda b: (b["start"] < x["end"])
                                              & (x["start"] < b["end"])))
    return rows.select("doc_id", "known", F.array_sort(F.concat("known", new)).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of the secrets in the documents table."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES],
                        F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
