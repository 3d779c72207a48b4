"""Streams: restarts resume without repeating rows, per-batch counts do not
carry over, and running counts equal the batch word count."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.sources.tables import Tables
from strata.streaming import jobs
from strata.streaming.sources import landed_stream

BUS_SCHEMA = ("topic string, partition int, offset bigint, timestamp timestamp_ntz, "
              "key binary, value binary")


def _land_chat(spark, folder, batches):
    """Made-up chat lines, one file per batch."""
    import datetime as dt
    for i, lines in enumerate(batches):
        rows = [("chat_lines", 0, i * 100 + j, dt.datetime(2024, 3, 1), None,
                 bytearray(line.encode())) for j, line in enumerate(lines)]
        spark.createDataFrame(rows, BUS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_restart_adds_no_rows(spark, sf_dir, tmp_path):
    path = Tables(spark, sf_dir).path("log_messages")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.telemetry_ingest(landed_stream(spark, path), out, ck)
    first = spark.read.orc(out).count()
    jobs.telemetry_ingest(landed_stream(spark, path), out, ck)
    assert spark.read.orc(out).count() == first
    want = Tables(spark, sf_dir).log_messages.where(F.col("topic") == "pc_client_log").count()
    assert first == want


def test_micro_batches_do_not_carry_counts(spark, tmp_path):
    src = str(tmp_path / "bus")
    _land_chat(spark, src, [["a b", "a"], ["a  c"]])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.micro_batch_word_count(landed_stream(spark, src, max_files_per_trigger=1), out, ck)
    got = sorted((r.batch_id, r.word, r["count"]) for r in spark.read.parquet(out).collect())
    batches = sorted({b for b, _, _ in got})
    assert len(batches) == 2
    first, second = batches
    assert {(w, c) for b, w, c in got if b == first} == {("a", 2), ("b", 1)}
    assert {(w, c) for b, w, c in got if b == second} == {("a", 1), ("", 1), ("c", 1)}


def test_running_counts_across_batches(spark, tmp_path):
    src = str(tmp_path / "bus")
    _land_chat(spark, src, [["a b", "a"], ["a  c"]])
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    jobs.running_word_count_table(landed_stream(spark, src, max_files_per_trigger=1), out, ck)
    got = {r.word: r["count"] for r in spark.read.parquet(out).collect()}
    assert got == {"a": 3, "b": 1, "c": 1, "": 1}


def _land_people(spark, folder, people, offset=0):
    import datetime as dt
    import json
    rows = [("people", 0, offset + i, dt.datetime(2024, 3, 1), None,
             bytearray(json.dumps(p).encode())) for i, p in enumerate(people)]
    spark.createDataFrame(rows, BUS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_person_csv_keeps_names_exactly(spark, tmp_path):
    # made-up person records for the test
    names = ["", None, 'a,"b"', " al ", "two\nlines", "\\N", "\\\\N", "tail\\", '"', "\tx\t",
             "a\rb", "a\r\nb"]
    src, out, ck = (str(tmp_path / name) for name in ("bus", "out", "ck"))
    _land_people(spark, src, [{"name": n, "age": i} for i, n in enumerate(names)])
    jobs.people_to_csv(landed_stream(spark, src), out, ck)
    got = sorted((r.age, r.name, r.dt) for r in jobs.read_people_csv(spark, out).collect())
    assert got == [(i, n, "20240401") for i, n in enumerate(names)]


@pytest.mark.parametrize("job,read", [
    (jobs.people_to_csv, jobs.read_people_csv),
    (jobs.people_sql, lambda spark, path: spark.read.parquet(path)),
])
def test_restart_takes_only_new_people(spark, tmp_path, job, read):
    src, out, ck = (str(tmp_path / name) for name in ("bus", "out", "ck"))
    # made-up person records for the test
    _land_people(spark, src, [{"name": "a", "age": 1}])
    job(landed_stream(spark, src), out, ck)
    _land_people(spark, src, [{"name": "b", "age": 2}], offset=1)
    job(landed_stream(spark, src), out, ck)
    assert sorted((r.name, r.age) for r in read(spark, out).collect()) == [("a", 1), ("b", 2)]


def test_restarted_counts_go_on(spark, tmp_path):
    src, out, per_batch = (str(tmp_path / name) for name in ("bus", "out", "per_batch"))
    for lines in (["a b"], ["a"]):
        _land_chat(spark, src, [lines])
        jobs.running_word_count(landed_stream(spark, src), out, f"{out}-ck")
        jobs.micro_batch_word_count(landed_stream(spark, src), per_batch, f"{per_batch}-ck")
    total = {r.word: r["count"] for r in jobs.latest_emitted(spark, out).collect()}
    assert total == {"a": 2, "b": 1}
    assert spark.read.parquet(per_batch).count() == 3


def test_repeated_batch_is_counted_once(spark, tmp_path):
    """A stop between a batch's output and its commit makes the stream run that
    batch again."""
    import os
    src, out, ck = (str(tmp_path / name) for name in ("bus", "out", "ck"))
    _land_chat(spark, src, [["a b"], ["a"]])

    def run():
        jobs.micro_batch_word_count(landed_stream(spark, src, max_files_per_trigger=1), out, ck)
        return sorted((r.batch_id, r.word, r["count"]) for r in spark.read.parquet(out).collect())

    before = run()
    for name in ("1", ".1.crc"):
        os.remove(f"{ck}/commits/{name}")
    assert run() == before


@pytest.mark.parametrize("job, topic, payload", [
    (jobs.telemetry_ingest, "pc_client_log", {"uid": 5, "event": "start"}),
    (jobs.envelope_ingest, "client_log_es", {"_source": {"father-vers": "7"}}),
])
def test_restarted_ingestion_takes_only_new_messages(spark, tmp_path, job, topic, payload):
    import datetime as dt
    import json
    src, out, ck = (str(tmp_path / name) for name in ("bus", "out", "ck"))
    for offset in range(2):
        # client messages made up for the test
        row = (topic, 0, offset, dt.datetime(2024, 3, 1), None, bytearray(json.dumps(payload).encode()))
        spark.createDataFrame([row], BUS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        job(landed_stream(spark, src), out, ck)
    rows = spark.read.orc(out).collect()
    assert len(rows) == 2 and {r[0] for r in rows if job is jobs.envelope_ingest} <= {"7"}


def test_restarted_crash_rates_count_on(spark, tmp_path):
    import datetime as dt
    import json
    src, out, ck = (str(tmp_path / name) for name in ("bus", "out", "ck"))
    for offset, event in enumerate(("crash", "start", "crash")):
        # client messages made up for the test; their names include a repeated one
        text = json.dumps({"date": 20240301, "time": 90500 + offset, "event": event})
        text = text.replace("{", '{"event": "old", "os-factory": "x", ')
        row = ("pc_client_log", 0, offset, dt.datetime(2024, 3, 1), None, bytearray(text.encode()))
        spark.createDataFrame([row], BUS_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        jobs.crash_rate_watch(landed_stream(spark, src), out, ck)
    rates = jobs.latest_emitted(spark, out).collect()
    assert [tuple(r) for r in rates] == [(dt.datetime(2024, 3, 1, 9), "x", 3, 2, 2 / 3)]
    # the state is a log of changes, kept in the checkpoint
    assert list((tmp_path / "ck" / "state").rglob("*.changelog"))
