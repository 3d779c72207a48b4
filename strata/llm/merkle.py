"""A Merkle tree over a table of documents: a manifest that any row can be checked with.

Every document is a leaf.  Up to ``FAN_OUT`` consecutive digests are hashed into
one, first within each source and then over the sources, until one root remains.
The levels are stored as node rows that link to their parents.  A recursive query
climbs from the leaves to the root over these links: it gathers the siblings on
the way, which prove that a leaf belongs to the root, and folds the digest of the
present row upwards, which shows whether the row is still as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import number_within
from strata.session import fresh_folder

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree over the sources; the name of a source's tree starts with '-' or '='.
TOP = ""

#: Leaves of one run have the same siblings above it, so they climb in one row,
#: each with its own folded digest.  The last step is at the root, which has no parent.
CLIMB_SQL = """
WITH RECURSIVE climb (leaves, siblings, subroot, root, node) AS (
  SELECT leaves, CAST('' AS BINARY), CAST(NULL AS BINARY), CAST(NULL AS BINARY), node
  FROM {starts}
  UNION ALL
  SELECT CASE WHEN n.parent IS NULL THEN c.leaves ELSE transform(c.leaves, x -> named_struct(
             'doc_id', x.doc_id, 'leaf', x.leaf, 'folded',
             unhex(sha2(lower(concat(hex(n.before), hex(x.folded), hex(n.after))), 256)))) END,
         concat(c.siblings, n.before, n.after),
         CASE WHEN n.subroot THEN n.digest ELSE c.subroot END,
         CASE WHEN n.parent IS NULL THEN n.digest END,
         n.parent
  FROM climb c JOIN {nodes} n ON c.node = n.node
)
SELECT leaves, siblings, subroot, root FROM climb WHERE node IS NULL
"""


def _digest(hexes: Column) -> Column:
    """SHA-256 of lower-case hex text, in 32 bytes."""
    return F.unhex(F.sha2(hexes, 256))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def row_digest(text: Column | None = None) -> Column:
    """Digest of a document's fields, each with its length in bytes, or '-' for NULL.

    ``text`` stands in for the text column.
    """
    parts = [F.col(c).cast("string") if text is None or c != "text" else text for c in FIELDS]
    return _digest(F.concat(*[F.coalesce(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p),
                                         F.lit("-")) for p in parts]))


def _stored(df: DataFrame, label: str) -> DataFrame:
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Every ``FAN_OUT`` consecutive nodes of a tree as one row, named like their parent."""
    fields = F.struct("place", *[c for c in nodes.columns if c not in ("tree", "place")])
    place = F.floor(F.col("place") / FAN_OUT).cast("long")
    return (nodes.groupBy("tree", place.alias("run_place"))
            .agg(F.array_sort(F.collect_list(fields)).alias("run"))
            .select("tree", F.col("run_place").alias("place"), "run",
                    F.concat_ws(":", F.lit(level), "run_place", "tree").alias("name")))


#: A run that is all of its tree: its only node is the tree's root.
_ALONE = "place = 0 AND size(run) = 1"


def _joined(digests: Column) -> Column:
    """The bytes of an array of digests, one after the other."""
    return F.unhex(F.array_join(F.transform(digests, F.hex), ""))


def _parent(digests: Column) -> Column:
    """The digest of the node above a run."""
    return _digest(_hex(_joined(digests)))


def _raised(level: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build trees upwards from ``level``: ``tree, place, node, digest, subroot``.

    Returns the node rows below the trees' roots, with ``parent`` and the siblings'
    digests ``before`` and ``after``, and the roots in the columns of ``level``.
    A level has a sixteenth of the rows of the one below.
    """
    none = level.limit(0)
    rows = none.select("node", F.lit("").alias("parent"), "digest", F.lit(b"").alias("before"),
                       F.lit(b"").alias("after"), "subroot")
    roots, k = none, 0
    while True:
        k += 1
        runs = _stored(_runs(level, k), "merkle-runs")
        roots = roots.unionByName(runs.where(_ALONE).select("tree", F.explode("run").alias("x"))
                                  .select("tree", "x.*"))
        more = runs.where(f"NOT ({_ALONE})")
        if more.isEmpty():
            return rows, roots
        digests = F.col("run.digest")
        rows = rows.unionByName(more.select("*", F.posexplode("run").alias("k", "x")).select(
            "x.node", F.col("name").alias("parent"), "x.digest",
            _joined(F.slice(digests, F.lit(1), F.col("k"))).alias("before"),
            _joined(F.slice(digests, F.col("k") + 2, F.lit(FAN_OUT))).alias("after"), "x.subroot"))
        level = more.select("tree", "place", F.col("name").alias("node"),
                            _parent(digests).alias("digest"), F.lit(False).alias("subroot"))


def _climbed(starts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Runs of leaves at the root; see ``CLIMB_SQL``."""
    spark = starts.sparkSession
    key = "spark.sql.cteRecursionRowLimit"
    limit = spark.conf.get(key, None)
    spark.conf.set(key, "-1")  # all levels of all runs; the climb ends at the root
    try:
        return _stored(spark.sql(CLIMB_SQL, starts=starts, nodes=nodes), "merkle-proofs")
    finally:
        if limit is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, limit)


def manifest(docs: DataFrame, now: Column | None = None) -> DataFrame:
    """Merkle proofs of all rows of ``docs``, and whether their present digests fit.

    Returns ``doc_id, leaf, subroot, root, proof, folded_root, verified``.  Digests
    are 32 bytes; ``proof`` joins those of all siblings on the way to the root.
    ``now`` is the digest of a row as it is now (see :func:`row_digest`), by default
    that of the row itself.  Leaves are in order of ``doc_id``, NULL first; rows
    that repeat an id are in order of their digests.  A NULL ``source`` is a source
    of its own, before all others.  An empty table has no root and no proofs.
    Columns other than ``FIELDS`` are ignored.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("-"))
    leaves = _stored(docs.select(tree.alias("tree"), "doc_id", row_digest().alias("digest"),
                                 (row_digest() if now is None else now).alias("now")), "leaves")
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest").asc(), F.col("now").asc()]
    placed = number_within(leaves, "tree", order, "place").withColumn(
        "place", F.col("place").cast("long") - 1)
    runs = _stored(_runs(placed, 0), "merkle-leaves")

    digests = F.col("run.digest")
    first = runs.select("tree", "place", F.col("name").alias("node"), F.when(
        F.expr(_ALONE), digests[0]).otherwise(_parent(digests)).alias("digest"), F.lit(False).alias("subroot"))
    rows, subroots = _raised(first)
    # by name in UTF-8 bytes, which is how Spark compares text
    numbered = number_within(subroots.withColumn("top", F.lit(TOP)), "top", [F.col("tree").asc()],
                             "place_of_source")
    upper, root = _raised(_stored(numbered.select(
        F.lit(TOP).alias("tree"), (F.col("place_of_source") - 1).cast("long").alias("place"), "node",
        "digest", F.lit(True).alias("subroot")), "merkle-subroots"))
    nodes = rows.unionByName(upper).unionByName(root.select(
        "node", F.lit(None).cast("string").alias("parent"), "digest", F.lit(b"").alias("before"),
        F.lit(b"").alias("after"), "subroot"))

    def fold(x: Column, k: Column) -> Column:
        others = F.concat(F.slice(digests, F.lit(1), k), F.array(x["now"]),
                          F.slice(digests, k + 2, F.lit(FAN_OUT)))
        return F.struct(x["doc_id"].alias("doc_id"), x["digest"].alias("leaf"),
                        F.when(F.expr(_ALONE), x["now"]).otherwise(_parent(others)).alias("folded"))

    starts = runs.select(F.transform("run", fold).alias("leaves"), F.col("name").alias("node"))
    climbed = _climbed(starts, _stored(nodes, "merkle-nodes"))
    run = F.col("leaves.leaf")
    return climbed.select("*", F.posexplode("leaves").alias("k", "x")).select(
        "x.doc_id", "x.leaf", "subroot", "root", F.concat(
            _joined(F.slice(run, F.lit(1), F.col("k"))),
            _joined(F.slice(run, F.col("k") + 2, F.lit(FAN_OUT))), "siblings").alias("proof"),
        F.col("x.folded").alias("folded_root"), (F.col("x.folded") == F.col("root"))
        .alias("verified"))
