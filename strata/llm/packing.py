"""Packing tokenised documents into sequences of one length with little padding.

A document's tokens are cut into full sequences and a rest.  How the rests
share sequences is a cutting-stock problem, solved on the histogram of their
lengths: a linear program over patterns of lengths, whose columns are priced by
a knapsack.  The patterns, rounded to whole numbers, are then given to the
documents by their rank within each length.  Short rests are first bundled, so
that rounding their lengths wastes nothing.  Only the histogram and the
patterns, whose sizes don't depend on the data, pass through the driver.
"""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.relational import number_within
from strata.session import fresh_folder
from strata.sources.tables import read_table

LENGTH = 1024
#: Tokens by which the lengths of rests are told apart.
GRAIN = 8
#: Share of patterns above the least number with which the program ends.
GAP = 2e-3
END_ID = 0
RANKS = "byte_bpe_50k.tiktoken"
#: The same vocabulary with the added tokens, which stand for themselves in a text.
TOKENIZER = "byte_bpe_50k.json"
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")
BATCH_BYTES = 1 << 22

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"


def load_encoder(folder: str, ranks: str = RANKS, tokenizer: str = TOKENIZER):
    """The byte-level BPE whose vocabulary ``ranks`` lists, with the added
    tokens of ``tokenizer``.

    It gives the ids that the ``tokenizers`` package gives with that file,
    several times faster, if special tokens in a text are allowed.
    """
    import tiktoken
    with open(os.path.join(folder, tokenizer), encoding="utf-8") as f:
        added = {t["content"]: t["id"] for t in json.load(f)["added_tokens"]}
    with open(os.path.join(folder, ranks), "rb") as f:
        pairs = (line.split() for line in f)
        return tiktoken.Encoding("bpe", pat_str=SPLIT, special_tokens=added,
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def tokenised_pieces(docs: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Each document's token ids, closed by ``END_ID``, in pieces of ``length``
    at most.  ``ids`` holds them as little-endian unsigned 32-bit numbers."""
    names = [c.split()[0] for c in PIECES.split(", ")]

    def encode(batches):
        encoder = load_encoder(folder)
        rows, held = [], 0

        def flush():
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.binary() if n == "ids" else pa.int64())
                 for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"),
                                END_ID).astype("<u4")
                for k in range(0, len(ids), length):
                    piece = ids[k:k + length].tobytes()
                    rows.append((doc_id.as_py(), k, len(piece) // 4, len(ids), piece))
                    held += len(piece)
                if held > BATCH_BYTES:
                    yield flush()
                    rows, held = [], 0
        if rows:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def price(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable pattern that fits, by unbounded knapsack, and its value."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for c in range(1, room + 1):
        best[c] = best[c - 1]
        fits = np.searchsorted(sizes, c, "right")
        if fits:
            gain = best[c - sizes[:fits]] + values[:fits]
            k = int(gain.argmax())
            if gain[k] > best[c] + 1e-12:
                best[c], last[c] = gain[k], k
    pattern, c = np.zeros(len(sizes)), room
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return float(best[room]), pattern


def cutting_patterns(demand: np.ndarray, room: int, most_columns: int = 20_000
                     ) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` that cover ``demand[s]`` pieces of each size ``s``
    exactly, with nearly the fewest patterns.  A pattern counts each size.

    The linear program is solved by column generation.  Its solution is rounded
    down, and the few pieces left are placed largest first.
    """
    sizes = np.flatnonzero(demand)
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return []
    left = demand[sizes].astype(np.int64)
    n = len(sizes)
    basis = np.diag((room // sizes).astype(float))
    inverse = np.diag(1 / np.diag(basis))
    # distinct tiny shifts keep the program from cycling among equal solutions
    amount = inverse @ (left + 1e-7 * np.arange(1, n + 1) / n)
    for _ in range(most_columns):
        value, column = price(inverse.sum(0), sizes, room)
        if value <= 1 + GAP:
            break
        step = inverse @ column
        ratio = np.where(step > 1e-9, amount / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratio.argmin())
        basis[:, out] = column
        amount = amount - ratio[out] * step
        amount[out] = ratio[out]
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
    chosen = []
    for times, column in zip(np.floor(amount + 1e-6).astype(np.int64), basis.T, strict=True):
        column = column.astype(np.int64)
        times = min([int(times), *(left[column > 0] // column[column > 0])])
        if times > 0:
            chosen.append((times, column))
            left = left - times * column
    while left.any():
        column, c = np.zeros(n, np.int64), room
        for k in range(n - 1, -1, -1):
            column[k] = min(left[k], c // sizes[k])
            c -= column[k] * sizes[k]
        times = int((left[column > 0] // column[column > 0]).min())
        chosen.append((times, column))
        left = left - times * column
    full = np.zeros((len(chosen), len(demand)), np.int64)
    full[:, sizes] = [c for _, c in chosen]
    return [(t, f) for (t, _), f in zip(chosen, full, strict=True)]


def sized_items(counts: dict[int, int], length: int, grain: int
                ) -> tuple[np.ndarray, list[tuple[int, int, int, int, int, int]]]:
    """How many items of each size, in grains, ``counts`` rests of each length make.

    Short rests of one length go together in bundles of ``grain``, which fill
    whole grains exactly; every other rest is an item, rounded up.  The rows say
    which ranks of a length make items: ``length, from_rank, to_rank``, the
    rests in an item, its size, and the first item's number within that size.
    """
    histogram, rows = np.zeros(length // grain + 1, np.int64), []
    for n, count in sorted(counts.items()):
        bundled = count - count % grain if n <= length // grain // 2 else 0
        for start, end, rests, size in ((0, bundled, grain, n), (bundled, count, 1, -(-n // grain))):
            if end > start:
                rows.append((n, start, end, rests, size, int(histogram[size])))
                histogram[size] += (end - start) // rests
    return histogram, rows


@dataclass
class Packing:
    """``pieces`` has the token ids; ``places`` says where each piece lies:
    ``piece, sequence_id, offset``."""

    pieces: DataFrame
    places: DataFrame

    def sequences(self) -> DataFrame:
        """Pieces with their ids and places."""
        return self.pieces.join(self.places, "piece")


def pack(docs: DataFrame, folder: str | None = None, length: int = LENGTH,
         grain: int = GRAIN) -> Packing:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into sequences.

    ``folder`` holds the tokenizer's files and defaults to ``TOKENIZER_DIR``.
    A NULL or empty text is one closing token.  Each row is a document of its
    own, also where a ``doc_id`` repeats or is NULL.  Other columns are ignored.
    """
    spark = docs.sparkSession
    stored = fresh_folder(spark, "pieces")
    (tokenised_pieces(docs, folder or os.environ["TOKENIZER_DIR"], length)
     .withColumn("piece", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(stored))
    pieces = spark.read.parquet(stored)
    rests = pieces.where(F.col("length") < length).select("piece", "length")
    histogram, items = sized_items(
        {r["length"]: r["count"] for r in rests.groupBy("length").count().collect()}, length, grain)

    # for each size, which of its ranks go to which pattern
    rows, first, taken = [], 0, np.zeros(len(histogram), np.int64)
    for times, pattern in cutting_patterns(histogram, length // grain):
        for s in np.flatnonzero(pattern):
            end = taken[s] + times * pattern[s]
            rows.append((int(s), int(taken[s]), int(end), int(times), int(first)))
            taken[s] = end
        first += times
    shares = spark.createDataFrame(
        rows, "for_size int, from_rank bigint, to_rank bigint, times bigint, first bigint")
    made = spark.createDataFrame(items, "of_length int, from_rest bigint, to_rest bigint, "
                                        "rests int, size int, first_item bigint")
    rest, at = F.col("rank") - 1, F.col("item")
    # the numbers of lengths and sizes bound both small sides, whatever the data is
    ranked = number_within(rests, "length", [F.asc("piece")], "rank").join(
        F.broadcast(made), (F.col("length") == F.col("of_length"))
        & (rest >= F.col("from_rest")) & (rest < F.col("to_rest"))).select(
        "piece", "length", "size", (F.col("first_item") + F.floor(
            (rest - F.col("from_rest")) / F.col("rests"))).alias("item"))
    placed = ranked.join(F.broadcast(shares), (F.col("size") == F.col("for_size"))
                         & (at >= F.col("from_rank")) & (at < F.col("to_rank"))).select(
        "piece", "length", "size",
        (F.col("first") + (at - F.col("from_rank")) % F.col("times")).alias("sequence_id"))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece")
    before = F.sum("length").over(order) - F.col("length")
    whole = pieces.where(F.col("length") == length).select(
        "piece", (F.lit(first) + F.col("piece")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"))
    places = placed.select("piece", "sequence_id", before.cast("long").alias("offset"))
    return Packing(pieces, whole.unionByName(places))


def packed_sequences(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The pieces of ``docs`` with their token ids and places."""
    return pack(docs, folder).sequences().drop("piece")


def document_packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of the documents table lies, with its ids' checksum."""
    packing = pack(read_table(spark, base_dir, "documents"))
    sums = packing.pieces.select("piece", "doc_id", "start", "length",
                                 F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return sums.join(packing.places, "piece").drop("piece")
