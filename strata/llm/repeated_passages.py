"""Removing passages that an earlier document has too.

A passage counts from 13 consecutive words on.  First the windows of 13 words
that recur are found by their hashes, and the earliest document with each gives
its text.  The recurring passages are then compiled into Aho-Corasick automata,
one for each bucket of documents and limited to what those may hold, and every
document is streamed through its bucket's automaton, which locates each
occurrence word by word.  Hashes only choose passages; the automaton compares
the words themselves.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.packing import packed, unpacked
from strata.llm.arrays import span_hashes, text_slices, window_hashes, words
from strata.llm.exchange import NO_ID, bucket_count, bucket_of, in_buckets
from strata.sources.tables import read_table

WINDOW = 13
SLICE = 1 << 22
#: Windows travel as whole 64-bit hashes: of windows that share one, only the
#: earliest document is asked for its text.
KEYS = {"keys": "<u8", "ids": "<i8"}
WANTED = {"owners": "<i8", "keys": "<u8", "dests": "<i4"}


def _windows(buf: np.ndarray, offsets: np.ndarray, n: int):
    starts, ends, first = words(buf, offsets)
    hashes, at = window_hashes(span_hashes(buf, starts, ends), first, n)
    return starts, ends, first, hashes, at


def _outer_holders(hashes: np.ndarray, ids: np.ndarray,
                   places: np.ndarray | None = None) -> np.ndarray:
    """Which windows to keep so that each hash has its least and its greatest document,
    in each of the documents' ``places`` if given."""
    places = np.zeros(len(ids), np.int32) if places is None else places
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    several = order[(np.append(same, False) | np.append(False, same))[:len(order)]]
    several = several[np.lexsort([ids[several], places[several], hashes[several]])]
    keep = np.ones(len(hashes), bool)
    if len(several):
        new = ((hashes[several[1:]] != hashes[several[:-1]])
               | (places[several[1:]] != places[several[:-1]]))
        keep[several[~(np.append(True, new) | np.append(new, True))]] = False
    return keep


def _spread_windows(shards: int, n: int):
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send the hashes of a partition's windows, and their documents, to the hashes' shards.

        Of a window's documents in one bucket, the least may be the earliest of all, and
        the greatest tells whether the bucket has a later one.  The others stay here, so
        a window that very many documents hold costs its shard two entries for each bucket
        of a slice.  The buckets of a slice share one row for each shard.
        """
        for batch in batches:
            ids, places = batch.column("id").to_numpy(), batch.column("bucket").to_numpy()
            for lo, hi, buf, offsets in text_slices(batch, limit=SLICE):
                _, _, first, hashes, at = _windows(buf, offsets, n)
                row = lo + np.searchsorted(first, at, "right") - 1
                holders = ids[row]
                keep = _outer_holders(hashes, holders, places[row])
                hashes, holders = hashes[keep], holders[keep]
                shard = ((hashes >> np.uint64(32)) % np.uint64(shards)).astype(np.int32)
                yield from packed(shard, {"keys": hashes.astype("<u8"), "ids": holders},
                                  "shard").to_batches()
    return spread


def _recurring(buckets: int):
    def find(table: pa.Table) -> pa.Table:
        """Of windows in several documents: the earliest document, and the
        buckets of the others."""
        got = unpacked(table, KEYS)
        order = np.argsort(got["keys"], kind="stable")
        keys, ids = got["keys"][order], got["ids"][order]
        same = keys[1:] == keys[:-1]
        again = np.append(same, False) | np.append(False, same)
        keys, ids = keys[again], ids[again]
        if len(keys):
            cut = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            owner = np.repeat(np.minimum.reduceat(ids, cut), np.diff(np.append(cut, len(keys))))
            later = ids > owner
            keys, owner, dest = keys[later], owner[later], bucket_of(ids[later], buckets)
            # a passage goes to each bucket once, however many of its documents have it
            order = np.lexsort([dest, owner, keys])
            keys, owner, dest = keys[order], owner[order], dest[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                            | (dest[1:] != dest[:-1]))[:len(keys)]
            keys, owner, dest = keys[new], owner[new], dest[new]
        else:
            owner, dest = ids, ids
        return packed(bucket_of(owner, buckets), {
            "owners": owner, "keys": keys, "dests": dest.astype("<i4")}, "bucket")
    return find


def _passages(n: int):
    def cut_out(wanted: pa.Table, docs: pa.Table) -> pa.Table:
        """The recurring passages of this bucket's documents, for each bucket
        that needs them."""
        want = unpacked(wanted, WANTED)
        order = np.lexsort([want["keys"], want["owners"]])
        want = {c: v[order] for c, v in want.items()}
        owners = np.unique(want["owners"])
        out = {"bucket": [], "owner": [], "passage": []}
        docs = docs.filter(pa.array(np.isin(docs.column("id").to_numpy(), owners)))
        for batch in docs.to_batches():
            ids = batch.column("id").to_numpy()
            for lo, hi, buf, offsets in text_slices(batch, limit=1):
                starts, ends, _, hashes, at = _windows(buf, offsets, n)
                a, b = np.searchsorted(want["owners"], [ids[lo], ids[lo] + 1]
                                       if ids[lo] < NO_ID else [ids[lo]] * 2)
                if ids[lo] == NO_ID:
                    b = len(want["owners"])
                keys, dests = want["keys"][a:b], want["dests"][a:b]
                left, right = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
                count = right - left
                place = np.repeat(at, count)
                pick = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                dest = dests[np.repeat(left, count) + pick]
                order = np.lexsort([place, dest])
                place, dest = place[order], dest[order]
                if not len(place):
                    continue
                cut = np.flatnonzero(np.append(True, (np.diff(place) > 1) | (np.diff(dest) != 0)
                                               | (np.diff(place) < 0)))
                last = np.append(cut[1:], len(place)) - 1
                for f, t in zip(cut, last, strict=True):
                    out["bucket"].append(dest[f])
                    out["owner"].append(ids[lo])
                    out["passage"].append(
                        buf[starts[place[f]]:ends[place[t] + n - 1]].tobytes())
        return pa.table({"bucket": pa.array(out["bucket"], pa.int32()),
                         "owner": pa.array(out["owner"], pa.int64()),
                         "passage": pa.array(out["passage"], pa.binary())})
    return cut_out


class PassageAutomaton:
    """Finds every window of ``n`` words of the passages given to it.

    Each word becomes two characters, one from either of two alphabets.  Nodes
    then have few children, among which the automaton searches one by one, and
    matches can't begin within a word.
    """

    UNKNOWN = "\0\0"

    def __init__(self, passages: list[tuple[int, bytes]], n: int):
        import ahocorasick
        self.size = 2 * n
        # the earliest document comes last, and its id stays
        split = [(owner, p.split()) for owner, p in sorted(passages, reverse=True)]
        counts = Counter(chain.from_iterable(p for _, p in split))
        base = math.isqrt(len(counts)) + 1
        self.codes = {w: chr(256 + k // base) + chr(257 + base + k % base)
                      for k, (w, _) in enumerate(counts.most_common())}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        owners = sorted({owner for owner, _ in split})
        number = {owner: k for k, owner in enumerate(owners)}
        self.owners = owners
        for owner, p in split:
            code, k = "".join(map(self.codes.__getitem__, p)), number[owner]
            for at in range(0, len(code) - self.size + 1, 2):
                self.automaton.add_word(code[at:at + self.size], k)
        self.automaton.make_automaton()

    def covered(self, doc_id: int, text_words: list[bytes]) -> list[tuple[int, int]]:
        """Word ranges that a window of an earlier document covers."""
        spans: list[tuple[int, int]] = []
        get, unknown = self.codes.get, self.UNKNOWN
        earlier = bisect_left(self.owners, doc_id)
        for end, owner in self.automaton.iter("".join([get(w, unknown) for w in text_words])):
            if owner < earlier:
                start, end = (end + 1 - self.size) // 2, (end + 1) // 2
                if spans and start <= spans[-1][1]:
                    spans[-1] = (spans[-1][0], end)
                else:
                    spans.append((start, end))
        return spans


def _remove(n: int):
    def remove(passages: pa.Table, docs: pa.Table) -> pa.Table:
        found = list(zip(passages.column("owner").to_pylist(),
                         passages.column("passage").to_pylist(), strict=True))
        automaton = PassageAutomaton(found, n) if found else None
        total, removed, kept = [], [], []
        ids = docs.column("id").to_pylist()
        for doc_id, text in zip(ids, docs.column("text"), strict=True):
            split = text.as_py().encode().split()
            total.append(len(split))
            spans = automaton.covered(doc_id, split) if automaton and len(split) >= n else []
            removed.append(sum(b - a for a, b in spans))
            for a, b in reversed(spans):
                del split[a:b]
            kept.append(b" ".join(split).decode())
        return pa.table({"id": pa.array(ids, pa.int64()), "n_words": pa.array(total, pa.int64()),
                         "n_removed": pa.array(removed, pa.int64()),
                         "kept": pa.array(kept, pa.string())})
    return remove


def spread_windows(texts: DataFrame, shards: int, n: int = WINDOW) -> DataFrame:
    """The hashes of all windows, packed in one row for each shard and slice of a partition.

    ``texts`` are dealt by ``bucket``.  Rows follow the text and the partitions, and not
    the buckets, of which a partition has several.
    """
    return texts.mapInArrow(_spread_windows(shards, n), "shard int, keys binary, ids binary")


def without_repeated_passages(docs: DataFrame, n: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs``.

    Words are separated by white space.  A word goes if it lies in ``n``
    consecutive words that also occur in a document with a smaller ``doc_id``;
    ``kept`` has the others, joined by single spaces.  All windows are judged
    on the input.  A NULL text has no words, a NULL ``doc_id`` comes after all
    others, and rows with the same ``doc_id`` don't remove each other's words.
    """
    buckets, shards = bucket_count(docs, 4), bucket_count(docs, 2)
    texts = in_buckets(docs, buckets).repartition("bucket")
    wanted = spread_windows(texts, shards, n).groupBy("shard").applyInArrow(
        _recurring(buckets), "bucket int, owners binary, keys binary, dests binary")
    passages = wanted.groupBy("bucket").cogroup(texts.groupBy("bucket")).applyInArrow(
        _passages(n), "bucket int, owner bigint, passage binary")
    again = in_buckets(docs, buckets).repartition("bucket").withColumnRenamed("bucket", "place")
    return (passages.groupBy("bucket").cogroup(again.groupBy("place"))
            .applyInArrow(_remove(n), "id bigint, n_words bigint, n_removed bigint, kept string")
            .select(F.nullif("id", F.lit(NO_ID)).alias("doc_id"), "n_words", "n_removed", "kept"))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What repeated passages take from each document, and what is left."""
    result = without_repeated_passages(read_table(spark, base_dir, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
