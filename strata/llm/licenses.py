"""License texts and notices in documents: an exact containment join.

A text is cut into overlapping blocks of words, and a block matches a template when it
holds at least ``THRESHOLD`` of the template's distinct words.  Words are ordered by how
many documents have them, rarest first.  A block that holds enough of a template must
then hold one of its first words (prefix filter), so only places with such a word are
looked at.  Blocks with too few words (length filter), or too few after the shared word
(position filter), are left out before the rest is compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import read_table

THRESHOLD = 0.8
#: Words of a block.  The next block begins after half of them, so a passage of
#: ``BLOCK / 2`` words or fewer is whole in one block.
BLOCK = 64
#: What stands between words: all of ASCII but small letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Words that stand for a license; those of an ``exact`` one must stand together."""

    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return self.text.split()


#: Names of licenses.
NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)
#: Opening sentences of the licenses and of the notices that refer to them.
NOTICES = tuple(Template(label, text) for label, text in (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this "
               "file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license"),
    ("lgpl", "this library is free software you can redistribute it and or modify it under the "
             "terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with "
            "or without fee is hereby granted provided that the above copyright notice"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by-nc", "licensed under cc by nc"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike international license"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
))


def words_of(text: Column) -> Column:
    """The text's words in lower case, none for NULL."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), "")


def documents_with(words: DataFrame, vocabulary: Sequence[str]) -> dict[str, int]:
    """In how many rows each word of ``vocabulary`` occurs; ``words`` has the array ``words``."""
    known = F.array_intersect(F.lit(list(vocabulary)), F.col("words"))
    counts = words.select(F.explode(known).alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def prefix_index(spark: SparkSession, templates: Sequence[Template], documents: dict[str, int],
                 threshold: float = THRESHOLD) -> DataFrame:
    """Each template under those of its words of which a matching block has at least one.

    ``tokens`` are the template's words in the global order, ``place`` is that of ``token``
    among them, and ``needs`` is how many a block must have.
    """
    rows = []
    for template in templates:
        tokens = sorted(set(template.words), key=lambda w: (documents[w], w))
        needs = len(tokens) if template.exact else math.ceil(threshold * len(tokens) - 1e-9)
        for place, token in enumerate(tokens[:len(tokens) - needs + 1]):
            rows.append(F.struct(*[F.lit(v).alias(k) for k, v in {
                "token": token, "place": place, "label": template.label, "exact": template.exact,
                "tokens": tokens, "needs": needs, "phrase": template.words,
                "ahead": template.words.index(token)}.items()]))
    return spark.range(1).select(F.inline(F.array(*rows)))


def find_templates(docs: DataFrame, templates: Sequence[Template] = NAMES + NOTICES,
                   threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, n_words, matches`` for each row of ``docs`` (``doc_id``, ``text``).

    ``matches`` has ``label, exact, start, share``: the first word (from 0) of the phrase
    or of the block, and the share of the template's distinct words found there.  All
    blocks that reach ``threshold`` are found.  Words are compared in lower case.  A NULL
    or empty text has no words and no matches; rows that repeat an id are searched one
    by one.  Other columns are ignored.
    """
    spark = docs.sparkSession
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    documents = documents_with(words, sorted({w for t in templates for w in t.words}))
    order = F.lit(sorted(documents, key=lambda w: (documents[w], w)))
    index = prefix_index(spark, templates, documents, threshold)

    # an empty word after the others, which is in no template, keeps a row for every text
    tokens = words.withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", "words", F.posexplode(F.array_append("words", F.lit(""))).alias("at", "token"))
    half = BLOCK // 2
    block = F.floor(F.col("at") / half).cast("int") * half
    starts = (F.when(F.col("token") == "", F.array(F.lit(0)))
              .when(F.col("exact"), F.array(F.col("at") - F.col("ahead")))
              .otherwise(F.array_distinct(F.array(block, F.greatest(block - half, F.lit(0))))))
    ends = spark.range(1).select(F.lit("").alias("token"), *[
        F.lit(None).cast(kind).alias(c) for c, kind in index.dtypes if c != "token"])
    # the index has a few rows for each template, and templates are parameters
    hits = (tokens.join(F.broadcast(index.unionByName(ends)), "token")
            .withColumn("start", F.explode(starts)).where("start >= 0"))
    length = F.when(F.col("exact"), F.size("phrase")).otherwise(BLOCK)
    held = (hits.withColumn("block", F.slice("words", F.col("start") + 1, length))
            .withColumn("known", F.array_intersect(order, F.col("block"))))
    rest = F.least(F.size("tokens") - F.col("place"), F.size("known") + 1
                   - F.array_position("known", F.col("token")))
    enough = (F.size("known") >= F.col("needs")) & (rest >= F.col("needs"))
    common = F.when(enough, F.size(F.array_intersect("tokens", "known"))).otherwise(0)
    found = F.when((common >= F.col("needs")) & (~F.col("exact") | (F.col("block") == F.col("phrase"))),
                   F.struct("label", "exact", "start", (common / F.size("tokens")).alias("share")))
    return (held.select("row", "doc_id", F.size("words").cast("long").alias("n_words"),
                        found.alias("match"))
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                F.array_sort(F.collect_set("match")).alias("matches")).drop("row"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licenses named or quoted in the documents table."""
    found = find_templates(read_table(spark, base_dir, "documents"))
    names = F.filter("matches", lambda m: m["exact"])
    listed = lambda some: F.array_join(F.array_sort(F.array_distinct(some["label"])), ",")
    start = lambda pick: pick(F.transform(names, lambda m: m["start"])).cast("long")
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        start(F.array_min).alias("first_word"), start(F.array_max).alias("last_word"),
        listed(names).alias("base_labels"), listed(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.col("matches.share")), F.lit(0.0)).alias("score"))
