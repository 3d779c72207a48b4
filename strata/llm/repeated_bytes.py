"""Removing every long byte string that occurs more than once in a corpus.

Suffix arrays show which strings repeat: a string that occurs twice is the
common prefix of two neighbours.  To sort suffixes in parallel, each string of
200 bytes belongs to an anchor, the 100 bytes in it with the lowest hash, and
equal strings have equal anchors.  Consecutive strings with one anchor form a
segment.  Segments whose anchor is found once hold nothing repeated, and equal
segments repeat as a whole, so only one of these is sorted, with those that
share no more than the anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.packing import packed, unpacked
from strata.llm.arrays import span_hashes, text_slices
from strata.llm.exchange import NO_ID, bucket_count, bucket_of, in_buckets
from strata.llm.suffixes import repeated_starts
from strata.session import fresh_folder
from strata.sources.tables import read_table

LENGTH = 200
SLICE = 1 << 20
#: What becomes of a segment: all of it repeats; it is to be sorted; both.
WHOLE, SORTED, BOTH = 1, 2, 3
ITEMS = {"ids": "<i8", "keys": "<u4", "contents": "<u8"}
MARKED = {**ITEMS, "marks": "<i1"}


def segments(buf: np.ndarray, offsets: np.ndarray, length: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last string start of each segment, and the hashes of its anchor
    and of its whole content.  The anchor has half the length of a string."""
    half = length // 2
    span = length - half + 1
    total = len(buf) - length + 1
    none = np.zeros(0, np.int64)
    room = np.diff(offsets) - length + 1
    room = np.maximum(room, 0)
    if total <= 0 or not room.any():
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    at = np.arange(len(buf) - half + 1)
    grams = span_hashes(buf, at, at + half)
    # the hash's high half decides and the place breaks ties, from the left
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:total], least[span - width:span - width + total])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.repeat(offsets[:-1] - np.cumsum(room) + room, room) + np.arange(room.sum())
    anchor = anchor[starts]
    cut = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1)))
    first, last = starts[cut], starts[np.append(cut[1:], len(starts)) - 1]
    place = (anchor[cut] - first).astype(np.uint64)
    content = span_hashes(buf, first, last + length) + place * np.uint64(0x9E3779B97F4A7C15)
    return first, last, grams[anchor[cut]], content


def _spread(shards: int, length: int):
    def spread(batches):
        for batch in batches:
            ids = batch.column("id").to_numpy()
            for lo, hi, buf, offsets in text_slices(batch, limit=SLICE):
                first, _, anchor, content = segments(buf, offsets, length)
                row = np.searchsorted(offsets, first, "right") - 1
                shard = ((anchor >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
                yield from packed(shard, {"ids": ids[lo:hi][row], "keys": anchor.astype("<u4"),
                                          "contents": content}, "shard").to_batches()
    return spread


def _mark(buckets: int):
    def mark(table: pa.Table) -> pa.Table:
        """Choose what is to be done with segments whose anchor recurs."""
        got = unpacked(table, ITEMS)
        order = np.lexsort([got["ids"], got["contents"], got["keys"]])
        ids, keys, contents = (got[c][order] for c in ITEMS)
        if not len(keys):
            return packed(keys.astype(np.int32), {**got, "marks": keys.astype("<i1")}, "bucket")
        new_key = np.append(True, keys[1:] != keys[:-1])
        new = new_key | np.append(True, contents[1:] != contents[:-1])
        content_no = np.cumsum(new) - 1
        key_no = np.cumsum(new_key) - 1
        copies = np.bincount(content_no)[content_no]
        kinds = np.bincount(key_no, new)[key_no]
        marks = np.where(copies > 1, WHOLE, 0) + np.where((kinds > 1) & new, SORTED, 0)
        some = marks > 0
        return packed(bucket_of(ids[some], buckets), {
            "ids": ids[some], "keys": keys[some], "contents": contents[some],
            "marks": marks[some].astype("<i1")}, "bucket")
    return mark


COVER = "bucket int, shard int, id bigint, start bigint, text binary, spans binary"


def _cut_out(shards: int, length: int):
    def cut_out(marked: pa.Table, docs: pa.Table) -> pa.Table:
        """Spans that repeat as a whole, and the segments to sort."""
        want = unpacked(marked, MARKED)
        order = np.lexsort([want["contents"], want["ids"]])
        want = {c: v[order] for c, v in want.items()}
        rows = []
        docs = docs.filter(pa.array(np.isin(docs.column("id").to_numpy(), want["ids"])))
        for batch in docs.to_batches():
            ids = batch.column("id").to_numpy()
            bucket = batch.column("bucket").to_numpy()
            for lo, _, buf, offsets in text_slices(batch, limit=1):
                a = np.searchsorted(want["ids"], ids[lo])
                b = np.searchsorted(want["ids"], ids[lo], "right")
                first, last, anchor, content = segments(buf, offsets, length)
                at = np.searchsorted(want["contents"][a:b], content)
                hit = (at < b - a) & (want["contents"][a:b][np.minimum(at, b - a - 1)] == content)
                # a document may hold one content several times, with one of them to sort
                mark = np.zeros(len(content), np.int8)
                mark[hit] = np.maximum.reduceat(want["marks"][a:b], np.flatnonzero(np.append(
                    True, np.diff(want["contents"][a:b]) != 0)))[
                    (np.cumsum(np.append(True, np.diff(want["contents"][a:b]) != 0)) - 1)[at[hit]]]
                whole = (mark & WHOLE) > 0
                if whole.any():
                    spans = np.stack([first[whole], last[whole] + length], 1)
                    rows.append((bucket[lo], None, ids[lo], None, None, spans.tobytes()))
                for k in np.flatnonzero(mark & SORTED):
                    rows.append((bucket[lo], int((anchor[k] >> np.uint64(32)) % np.uint64(shards)),
                                 ids[lo], first[k], buf[first[k]:last[k] + length].tobytes(),
                                 None))
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
        names = [c.split()[0] for c in COVER.split(", ")]
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
    return cut_out


def _sort(length: int):
    def sort(table: pa.Table) -> pa.Table:
        """Spans of the repeated strings in this shard's segments."""
        parts = table.column("text").to_pylist()
        place = table.column("start").to_numpy()
        spans = []
        for start, found in zip(place, repeated_starts(parts, length), strict=True):
            if len(found):
                cut = np.flatnonzero(np.append(True, np.diff(found) > 1))
                last = found[np.append(cut[1:], len(found)) - 1]
                spans.append(np.stack([found[cut], last + length], 1).astype(np.int64) + start)
            else:
                spans.append(np.zeros((0, 2), np.int64))
        return pa.table({"bucket": table.column("bucket"), "id": table.column("id"),
                         "spans": pa.array([s.tobytes() for s in spans], pa.binary())})
    return sort


def _remove(covers: pa.Table, docs: pa.Table) -> pa.Table:
    """Drop the spans given for each document."""
    spans: dict[int, list[bytes]] = {}
    for key, raw in zip(covers.column("id").to_pylist(), covers.column("spans").to_pylist(),
                        strict=True):
        spans.setdefault(key, []).append(raw)
    ids = docs.column("id").to_pylist()
    size, removed, runs, kept = [], [], [], []
    for key, text in zip(ids, docs.column("text"), strict=True):
        data = text.as_py().encode()
        found = np.frombuffer(b"".join(spans.get(key, [])), np.int64).reshape(-1, 2)
        found = found[np.argsort(found[:, 0], kind="stable")]
        left, at, gone, n = [], 0, 0, 0
        end = -1
        for a, b in found.tolist():
            if a > end:
                left.append(data[at:a])
                n += 1
                gone += b - a
            elif b > end:
                gone += b - end
            end = at = max(end, b)
        left.append(data[at:])
        size.append(len(data))
        removed.append(gone)
        runs.append(n)
        kept.append(b"".join(left))
    return pa.table({"id": pa.array(ids, pa.int64()), "n_bytes": pa.array(size, pa.int64()),
                     "n_removed": pa.array(removed, pa.int64()),
                     "n_spans": pa.array(runs, pa.int64()), "kept": pa.array(kept, pa.binary())})


def without_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for each row of ``docs``.

    Texts are taken as UTF-8 bytes, and a NULL text as empty.  A byte goes if
    it lies in ``length`` bytes of its document that also start anywhere else,
    in the same document or another.  ``kept`` has the other bytes, which may
    cut characters apart, and ``n_spans`` counts the removed runs.  All strings
    are judged on the input.  Rows must differ in ``doc_id``; those that don't
    lose what any of them has to lose.
    """
    spark = docs.sparkSession
    buckets = bucket_count(docs, 8)
    texts = in_buckets(docs, buckets)
    marked = (texts.select("id", "text")
              .mapInArrow(_spread(buckets, length),
                          "shard int, ids binary, keys binary, contents binary")
              .groupBy("shard").applyInArrow(_mark(buckets), "bucket int, ids binary, "
                                             "keys binary, contents binary, marks binary"))
    folder = fresh_folder(spark, "segments")
    (marked.groupBy("bucket").cogroup(in_buckets(docs, buckets).withColumn("place", F.col("bucket"))
                                      .groupBy("place"))
     .applyInArrow(_cut_out(buckets, length), COVER).write.parquet(folder))
    cut = spark.read.parquet(folder)
    covers = cut.where("spans IS NOT NULL").select("bucket", "id", "spans").unionByName(
        cut.where("text IS NOT NULL").groupBy("shard").applyInArrow(
            _sort(length), "bucket int, id bigint, spans binary"))
    return (covers.groupBy("bucket").cogroup(
        texts.withColumnRenamed("bucket", "place").groupBy("place"))
        .applyInArrow(_remove, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, "
                      "kept binary")
        .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                "kept"))


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated strings take from each document, and what is left."""
    result = without_repeated_bytes(read_table(spark, base_dir, "documents"))
    return result.select("doc_id", "n_bytes", "n_removed", "n_spans",
                         F.sha2("kept", 256).alias("kept_sha256"))
