"""Mixing documents so that tokens follow target shares of several traits.

The tokens of each cell (one value for each trait) are raked: iterative
proportional fitting scales them to one trait's targets after the other until
all hold.  Values too scarce for their targets stay whole, and the others share
what they lack.  A document then stays with the probability that its cell's
weight calls for.  Everything is built from DataFrame operations; the cells are a
table that Spark keeps distributed, however many there are.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_folder
from strata.sources.tables import read_table

TRAITS = ("source", "lang", "topic")
#: Target share of a value: its share of all tokens to this power, normalised.
#: 1 leaves the mix as it is, 0 makes all values equal.
SMOOTHING = 0.9
TOLERANCE = 5e-3
MOST_ROUNDS = 50
MISSING = "(none)"


def token_estimate(text: Column) -> Column:
    """White-space separated words of a text; one for an empty one."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+")),
                      F.lit(1)).cast("long")


def topic(text: Column) -> Column:
    """A coarse topic by what the text holds."""
    text = F.coalesce(text, F.lit(""))
    return (F.when(text.contains(" | "), "tables").when(text.contains("@"), "contacts")
            .when(text.contains("License") | text.contains("Copyright"), "legal")
            .otherwise("prose"))


def smoothed_targets(cells: DataFrame, trait: str, power: float = SMOOTHING) -> DataFrame:
    """Target ``share`` of each value of a trait."""
    shares = cells.groupBy(trait).agg(F.pow(F.sum("tokens").cast("double"), F.lit(power))
                                      .alias("raised"))
    return shares.crossJoin(F.broadcast(shares.agg(F.sum("raised").alias("all")))).select(
        trait, (F.col("raised") / F.col("all")).alias("share"))


def given_targets(cells: DataFrame, trait: str, weights: dict[str, float]) -> DataFrame:
    """Target ``share`` of each value of a trait from the ``weights`` of some.

    The others get none.  Weights need not add up to 1; those of values that no
    document has don't count.
    """
    listed = cells.sparkSession.createDataFrame(
        [(v, float(w)) for v, w in weights.items()], f"{trait} string, weight double")
    found = cells.select(trait).distinct().join(listed, trait, "left").select(
        trait, F.coalesce("weight", F.lit(0.0)).alias("weight"))
    return found.crossJoin(F.broadcast(found.agg(F.sum("weight").alias("all")))).select(
        trait, F.coalesce(F.try_divide("weight", "all"), F.lit(0.0)).alias("share"))


def _stored(df: DataFrame) -> DataFrame:
    folder = fresh_folder(df.sparkSession, "mixing")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _level(held: DataFrame, size: float) -> float:
    """The tokens for a share of 1 at which the values give ``size`` in all,
    those that have fewer than their share giving what they have."""
    level = size
    while True:
        scarce = F.col("sum") <= F.col("share") * F.lit(level)
        whole, rest = held.agg(F.sum(F.when(scarce, F.col("sum")).otherwise(0)),
                               F.sum(F.when(scarce, 0.0).otherwise(F.col("share")))).first()
        higher = (size - whole) / rest if rest else level
        if higher <= level * (1 + 1e-9):
            return level
        level = higher


def reachable_targets(cells: DataFrame, targets: dict[str, DataFrame],
                      exact: Collection[str] = ()) -> tuple[dict[str, DataFrame], float]:
    """The shares that the values can have without repeating a document, and
    the tokens of the mix.

    A value with more than its target share of all tokens is cut to about that
    many; a scarcer one stays whole, and the others take over what it lacks, in
    proportion to their targets.  So a rare value, however far from its target,
    costs the others next to nothing.  The targets of the traits in ``exact``
    are met instead, so the scarcest of their values sets the size.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    held = {trait: _stored(cells.groupBy(trait).agg(F.sum("tokens").alias("sum"))
                           .join(shares, trait)) for trait, shares in targets.items()}
    within = F.sum(F.least(F.col("sum"), F.col("share") * F.lit(total)))
    scarcest = F.min(F.try_divide("sum", "share"))
    size = min(sums.agg(scarcest if trait in exact else within).first()[0] or 0.0
               for trait, sums in held.items())
    if not size:
        return targets, size
    return {trait: sums.select(trait, (F.least(
        F.col("sum"), F.col("share") * F.lit(_level(sums, size))) / F.lit(size)).alias("share"))
        for trait, sums in held.items()}, size


def rake(cells: DataFrame, targets: dict[str, DataFrame], size: float,
         tolerance: float = TOLERANCE, most_rounds: int = MOST_ROUNDS) -> DataFrame:
    """Add to ``cells`` a ``weight``: the tokens to take from each, ``size`` in
    all, so that the shares of each trait's values meet their targets.

    No cell gives more tokens than it has.  Rounds end when no weight changes
    by more than ``tolerance`` of its tokens.
    """
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(most_rounds):
        fitted = fitted.withColumn("before", F.col("weight"))
        for trait, shares in targets.items():
            sums = fitted.groupBy(trait).agg(F.sum("weight").alias("sum"))
            factors = sums.join(shares, trait).select(
                trait, F.coalesce(F.try_divide(F.col("share") * F.lit(size), F.col("sum")),
                                  F.lit(0.0)).alias("factor"))
            fitted = _stored(fitted.join(factors, trait).withColumn(
                "weight", F.least(F.col("weight") * F.col("factor"), F.col("tokens"))
            ).drop("factor"))
        change = F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))
        if (fitted.agg(change).first()[0] or 0.0) <= tolerance:
            break
    return fitted.drop("before")


def with_traits(docs: DataFrame) -> DataFrame:
    """``docs`` with its traits, none of them NULL, and tokens, under names
    that start with two underscores."""
    present = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(MISSING))
    return docs.withColumns({"__source": present("source"), "__lang": present("lang"),
                             "__topic": topic(F.col("text")),
                             "__tokens": token_estimate(F.col("text"))})


def mix(docs: DataFrame, power: float = SMOOTHING, seed: int = 0,
        weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """``docs`` with ``__probability`` and ``__kept``.

    ``docs`` has ``doc_id, text, source, lang``; a NULL trait is a value of its
    own.  No document is repeated; see :func:`reachable_targets` for what that
    means for scarce values.  ``weights`` sets the targets of some of ``TRAITS``,
    as in ``{"source": {"books": 2, "web": 3}}``; these are met as they are, and
    values without a weight are left out.  Other traits get smoothed targets.
    Whether a document stays depends on its ``doc_id``, its probability and
    ``seed`` alone, so a rerun chooses the same ones.
    """
    rows = with_traits(docs)
    keys = [f"__{t}" for t in TRAITS]
    cells = _stored(rows.groupBy(*keys).agg(F.sum("__tokens").alias("tokens")))
    given = {f"__{t}": w for t, w in (weights or {}).items()}
    if unknown := given.keys() - set(keys):
        raise ValueError(f"no such traits: {sorted(k[2:] for k in unknown)}")
    targets, size = reachable_targets(cells, {
        k: given_targets(cells, k, given[k]) if k in given else smoothed_targets(cells, k, power)
        for k in keys}, given)
    odds = rake(cells, targets, size).select(
        *keys, (F.col("weight") / F.col("tokens")).alias("__probability"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return rows.join(odds, keys).withColumn("__kept", draw < F.col("__probability")).select(
        *docs.columns, *keys, "__tokens", "__probability", "__kept")


def sample_to_targets(docs: DataFrame, power: float = SMOOTHING,
                      weights: dict[str, dict[str, float]] | None = None) -> DataFrame:
    """The documents that :func:`mix` keeps, with their own columns."""
    return mix(docs, power, weights=weights).where("__kept").select(*docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its traits, its probability and whether it stays."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix(docs).select("doc_id", *[F.col(f"__{c}").alias(c) for c in
                                        (*TRAITS, "tokens", "probability", "kept")])
