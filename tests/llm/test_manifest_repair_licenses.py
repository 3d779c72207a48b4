"""Merkle manifests, transcript repair and license search, against plain versions of each."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from strata.llm import conversations, licenses, merkle

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, node string, run int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field_digest(row, text) -> str:
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], text)]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(level: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over ``level``, and for each node its left and right siblings by level."""
    siblings, below = [[] for _ in level], [[k] for k in range(len(level))]
    while len(level) > 1:
        runs = [range(a, min(a + 16, len(level))) for a in range(0, len(level), 16)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    siblings[leaf].append(([level[j] for j in run if j < k],
                                           [level[j] for j in run if j > k]))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        level = [sha(*[level[k] for k in run]) for run in runs]
    return level[0], siblings


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 17}, {None: 3, "b": 1, "ä": 290, "a": 16},
                                   {f"s{k}": 2 for k in range(18)}])
def test_manifest(spark, sizes):
    rows = [(1000 * s + k if k else None, None if k == 2 else f"Text {k} é", None, source, k, "x", 1)
            for s, (source, n) in enumerate(sizes.items()) for k in range(n)]
    docs = spark.createDataFrame(rows, DOCUMENT).repartition(3)
    now = merkle.row_digest(F.when(F.col("doc_id") % 3 == 1, F.lower("text")).otherwise(F.col("text")))
    subroots, leaves = [], []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        mine = sorted((r for r in rows if r[3] == source), key=lambda r: r[0] or -1)
        root, siblings = tree([field_digest(r, r[1]) for r in mine])
        subroots.append(root)
        leaves.append(list(zip(mine, siblings, strict=True)))
    root, above = tree(subroots)
    want = set()
    for subroot, upper, members in zip(subroots, above, leaves, strict=True):
        for row, siblings in members:
            text = row[1]
            changed = row[0] is not None and row[0] % 3 == 1 and text is not None
            folded = field_digest(row, text.lower() if changed else text)
            for before, after in siblings + upper:
                folded = sha(*before, folded, *after)
            want.add((row[0], field_digest(row, text), subroot, root,
                      "".join(d for b, a in siblings + upper for d in b + a), folded, folded == root))
    got = {tuple(v.hex() if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in merkle.manifest(docs, now).collect()}
    assert got == want
    assert any(not r[-1] for r in want) == any((r[0] or 0) % 3 == 1 and r[1] for r in rows)


def test_manifest_of_repeated_rows_and_of_none(spark):
    docs = spark.createDataFrame([(1, "same", "en", "s", 4, "x", 1)] * 40 + [(None,) * 5 + ("x", 1)] * 2,
                                 DOCUMENT)
    proofs = merkle.manifest(docs).collect()
    assert len(proofs) == 42 and all(r["verified"] for r in proofs)
    assert merkle.manifest(docs.where("false")).count() == 0


def cheapest(initials: str, faults: str) -> tuple[int, str]:
    """Least cost and edits by trying all edits in order of cost."""
    n, open_states, seen = len(initials), [(0, "", 0, "")], set()
    while True:
        cost, edits, i, out = heapq.heappop(open_states)
        if i == n and re.fullmatch("(s?(ua)+)?", out):
            return cost, edits
        if (i, out) in seen or len(out) > n + 3 or not re.fullmatch("s?(ua)*u?", out):
            continue
        seen.add((i, out))
        for x in "ua":
            heapq.heappush(open_states, (cost + 5, edits + "I", i, out + x))
        if i < n:
            heapq.heappush(open_states, (cost + 2, edits + "D", i + 1, out))
            if faults[i] not in "bd":
                kept = cost + 5 * (faults[i] == "t")
                heapq.heappush(open_states, (kept, edits + "K", i + 1, out + initials[i]))
                for x in "ua":
                    heapq.heappush(open_states, (kept + 1, edits + "R", i + 1, out + x))


def test_alignment_is_the_cheapest():
    rng = random.Random(4)
    for _ in range(1500):
        n = rng.randint(0, 8)
        initials = "".join(rng.choices("suax", [1, 4, 4, 1], k=n))
        faults = "".join(rng.choices("bdt-", [1, 1, 1, 5], k=n))
        assert conversations.align(initials, faults) == cheapest(initials, faults)
    # far from the first band
    assert conversations.align("u" * 60, "-" * 60) == (30, "KR" * 30)


def test_repair_conversations(spark):
    # chat turns made up for the test
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi there!"), (1, 2, "assistant", "Hello."),
            (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "user", "Two?"), (2, 4, "assistant", "cut"),
            (3, None, None, None), (3, 5, "assistant", " \n"),
            (None, 1, "user", "Who?"), (None, 2, "bot", "Me.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, "
                                  "text string, cost int").repartition(4)
    got = {r["conv_id"]: r for r in conversations.repair_conversations(turns).collect()}
    assert set(got) == {1, 2, 3, None}
    numbers = lambda r: (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"], r["cost"])
    assert numbers(got[1]) == (0, 0, 0, 0, 0, 0) and got[1]["audit"] == "KKK"
    # a copy goes, the second question becomes the answer, the cut turn goes
    assert numbers(got[2]) == (2, 0, 1, 1, 2, 5) and got[2]["audit"] == "KDRD"
    assert [tuple(t) for t in got[2]["repaired"]] == [("user", "One?"), ("assistant", "Two?")]
    assert numbers(got[3]) == (0, 2, 0, 0, 1, 4) and got[3]["repaired"] == []
    assert got[None]["audit"] == "KR" and got[None]["repaired"][1]["role"] == "assistant"
    assert conversations.repair_conversations(turns.where("false")).count() == 0
    one_batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(one_batch, 2)  # conversations that span batches
    try:
        assert {r["conv_id"]: r for r in conversations.repair_conversations(turns).collect()} == got
    finally:
        spark.conf.unset(one_batch)


def test_find_templates(spark):
    rng = random.Random(1)
    vocabulary = sorted({w for t in licenses.NAMES + licenses.NOTICES for w in t.words}) + ["été", "x1"]
    texts = [None, "", "...", "MIT-License; mit license", "cc\x00BY, cc by"]
    for k in range(60):
        words = rng.choices(vocabulary, k=rng.randint(0, 150))
        notice = rng.choice(licenses.NOTICES).words
        notice = [w for w in notice if rng.random() > 0.15]
        at = rng.randint(0, len(words))
        texts.append(rng.choice([" ", ", "]).join(words[:at] + notice * (k % 3 > 0) + words[at:]))
    docs = spark.createDataFrame([(i % 50, t, "row", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token string, start int").repartition(3)
    want = []
    for i, text in enumerate(texts):
        words, found = re.findall("[a-z0-9é]+", (text or "").lower()), set()
        for t in licenses.NAMES:
            found |= {(t.label, True, k, 1.0) for k in range(len(words))
                      if words[k:k + len(t.words)] == t.words}
        for t in licenses.NOTICES:
            for k in range(0, len(words), 32):
                share = len(set(t.words) & set(words[k:k + 64])) / len(set(t.words))
                if share >= 0.8:
                    found.add((t.label, False, k, share))
        want.append((i % 50, len(words), sorted(found)))
    got = [(r["doc_id"], r["n_words"], sorted(map(tuple, r["matches"])))
           for r in licenses.find_templates(docs).collect()]
    assert sorted(got) == sorted(want) and sum(len(w[2]) for w in want) > 50
    assert licenses.find_templates(docs.where("false")).count() == 0
