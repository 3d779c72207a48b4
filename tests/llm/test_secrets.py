"""Secret scans against Python's own patterns and entropy, on strings made up for the test."""

from __future__ import annotations

import base64
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from strata.llm import secrets

KNOWN = (("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", 2, 8),
         ("access", "AKIA[A-Z0-9]+", 0, 16), ("hex", "[0-9a-f]+", 0, 32))


def stretch(text: str, kind: secrets.CharacterClass, window: int = 20) -> tuple[int, int]:
    high = []
    for k in range(len(text) - window + 1):
        part = text[k:k + window]
        if set(part) <= set(kind.characters):
            bits = -sum(n / window * math.log2(n / window) for n in Counter(part).values())
            if bits >= kind.bits - 1e-9:
                high.append(k)
    return (high[0] + 1, high[-1] + window) if high else (0, 0)


def test_known_formats_in_random_texts(spark):
    rng = random.Random(2)
    pieces = ["password", "API_KEY", "token", '"', "'", " ", ":", "=", "é", "AKIA", "ABCDEFGH1234", "\n",
              "0123456789abcdef", "deadbeef", "x.y-z", "secret", "=" * 3, "Z"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(300)] + [""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: {(s["start"], s["end"], s["kind"]) for s in r["known"]}
           for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        assert got[i] == {(m.start(), m.end(), kind) for kind, pattern, group, least in KNOWN
                          for m in re.finditer(pattern, text) if len(m[group]) >= least}


def test_entropy_of_windows(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab01 Zq9+", k=n)) for n in range(15, 60)] + ["".join(
        rng.choices(secrets.CLASSES[1].characters, k=n)) for n in range(18, 50)] + ["a" * 40]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for kind in secrets.CLASSES:
        found = {r[0]: tuple(r[1]) for r in rows.select(
            "text", secrets.random_stretch(F.col("text"), kind)).collect()}
        assert found == {t: stretch(t, kind) for t in texts}


def test_long_strings_and_harmless_words(spark):
    long = base64.b64encode(random.Random(4).randbytes(150_000)).decode()
    key = "AbC9zQ81kLmN0pXy72VtRw5E"
    docs = spark.createDataFrame([(1, long), (2, f"my-example-key={key}"), (3, "example-placeholder-changeme")],
                                 "doc_id long, text string")
    spans = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]]
             for r in secrets.find_secrets(docs).collect()}
    assert spans[1][-1][1] == len(long) and spans[3] == []
    assert any(a <= 15 and b == 15 + len(key) for a, b in spans[2])
