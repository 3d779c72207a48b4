"""Topics, page faults and account reports on hand-written rows and on the raw tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from strata.plans import accounts, corpus


@pytest.mark.parametrize("job, sql", [
    (corpus.document_topics_job, corpus.DOCUMENT_TOPICS_SQL),
    (accounts.active_accounts_trend_job, accounts.ACTIVE_ACCOUNTS_TREND_SQL),
    (accounts.room_reload_horizon_job, accounts.ROOM_RELOAD_HORIZON_SQL)])
def test_reports_equal_their_sql(spark, dataset, job, sql):
    folder, con = dataset
    assert_same_rows(job(spark, folder), con, sql)


def test_unregistered_sources_get_the_default_topic(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (2, "a", "de"), (3, "A", "en"), (4, None, "en"),
                                  (5, "a", None)], "doc_id long, source string, lang string")
    register = spark.createDataFrame([("a", "en", "news")] * 2 + [("b", "de", "law")],
                                     "source string, lang string, topic string")
    got = dict(map(tuple, corpus.document_topics(docs, register).collect()))
    assert got == {1: "news", 2: "other", 3: "other", 4: "other", 5: "other"}


@pytest.mark.parametrize("html, faults", [
    ("<p>a</p>", {}),
    ("<P><b>a</p>", {("unclosed", "b"): 1}),
    ("<p><p>a</p>", {("unclosed", "p"): 1}),
    ("</i><i></i></i>", {("unopened", "i"): 2}),
    ("<div><a><a></div></a>", {("unclosed", "a"): 2, ("unopened", "a"): 1}),
    ("<br><img src='x'></br><hr/>", {}),
    ("<!-- <b> --><u></u><!-- </u> <b>", {}),
    ("<script>var a = '<p>';</SCRIPT ><style>b</style>", {}),
    ("<script>a<b></scripts>", {("unclosed", "script"): 1}),
    ("a < b <c d\n='e'></c> <3 <x", {}),
    ("<my-tag></my>", {}),
])
def test_unpaired_tags(html, faults):
    assert corpus.unpaired_tags(html) == faults


def test_page_faults(spark):
    # addresses made up for the test
    html = ("<p>Write to ann.b@mail.example.org, or 'bob@host', a@b.cc <i>x@y@z.org x@y@z.org "
            "mailto:carl_9@a-b.example</p>")
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<b>")], "page_id long, html string")
    got = sorted(map(tuple, corpus.page_faults(pages).collect()))
    assert got == [(1, "email", "a@b.cc", 1), (1, "email", "bob@host", 1), (1, "email", "x@y@z.org", 2),
                   (1, "unclosed", "i", 1), (4, "unclosed", "b", 1)]
