"""Reports on the text corpus: the topic of each document, and faults in web pages."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import lookup_with_default
from strata.functions.text import email_valid
from strata.sources.tables import Tables

NO_TOPIC = "other"


def document_topics(documents: DataFrame, register: DataFrame) -> DataFrame:
    """``doc_id, topic``: what ``register`` says for a document's source and language.

    The register becomes one map of languages to topics for each source, so documents
    need one look-up by source, and Spark sends the register to them while it is small.
    """
    pairs = register.groupBy("source", "lang").agg(F.min("topic").alias("topic"))
    topics = pairs.groupBy(F.col("source").alias("registered")).agg(
        F.map_from_entries(F.collect_list(F.struct("lang", "topic"))).alias("topics"))
    found = documents.join(topics, F.col("source") == F.col("registered"), "left")
    return found.select("doc_id", lookup_with_default(F.col("topics"), F.col("lang"), NO_TOPIC)
                        .alias("topic"))


#: Elements without content, which take no closing tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: A comment, or a tag with its slash and name; what follows the name ends at the next '>'.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9]*)[^>]*>", re.DOTALL)
#: The end of an element whose content is no markup.
END_OF = {name: re.compile(rf"</{name}(?![A-Za-z0-9])[^>]*>", re.IGNORECASE)
          for name in ("script", "style")}


def unpaired_tags(html: str) -> Counter[tuple[str, str]]:
    """How many tags of each name are ``unclosed`` or ``unopened``.

    A closing tag closes the latest open one of its name; those opened since stay
    unclosed.
    """
    faults: Counter[tuple[str, str]] = Counter()
    stack: list[str] = []
    waiting: Counter[str] = Counter()
    at = 0
    while found := MARKUP.search(html, at):
        at = found.end()
        if not found[2] or (name := found[2].lower()) in VOID:
            continue
        if not found[1]:
            stack.append(name)
            waiting[name] += 1
            if name in END_OF:
                end = END_OF[name].search(html, at)
                at = end.start() if end else len(html)
        elif not waiting[name]:
            faults["unopened", name] += 1
        else:
            while (last := stack.pop()) != name:
                waiting[last] -= 1
                faults["unclosed", last] += 1
            waiting[name] -= 1
    faults.update(("unclosed", name) for name in stack)
    return faults


def tag_faults(pages: DataFrame) -> DataFrame:
    """``page_id, rule, subject, faults`` for the tags of each page without a partner."""
    def check(batches):
        for batch in batches:
            rows = [(page, *fault, n) for page, html in zip(*[c.to_pylist() for c in batch.columns],
                                                            strict=True)
                    for fault, n in unpaired_tags(html).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(
                    zip(*rows, strict=True) if rows else [()] * 4,
                    (pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                ["page_id", "rule", "subject", "faults"])

    return pages.select("page_id", "html").where("html IS NOT NULL").mapInArrow(
        check, "page_id bigint, rule string, subject string, faults bigint")


def addresses(html: Column) -> Column:
    """Every longest run around an '@' without white space, quotes, brackets, ':' or ','."""
    run = r"""[^\s'"<>:,@]*@[^\s'"<>:,]*"""
    return F.regexp_extract_all(html, F.lit(run), F.lit(0))


def page_faults(pages: DataFrame) -> DataFrame:
    """Each page's faults by rule: tags without a partner, and invalid e-mail addresses."""
    mails = (pages.select("page_id", F.explode(addresses(F.col("html"))).alias("subject"))
             .where(~email_valid(F.col("subject"))).select(
                 "page_id", F.lit("email").alias("rule"), "subject", F.lit(1).cast("long").alias("faults")))
    return (tag_faults(pages).unionByName(mails).groupBy("page_id", "rule", "subject")
            .agg(F.sum("faults").alias("faults")))


def document_topics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return document_topics(t.documents, t.source_topics)


def page_faults_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_faults(Tables(spark, base_dir).pages)


DOCUMENT_TOPICS_SQL = """
SELECT doc_id, coalesce((SELECT min(topic) FROM source_topics t
                         WHERE t.source = d.source AND t.lang = d.lang), 'other') AS topic
FROM documents d
"""
