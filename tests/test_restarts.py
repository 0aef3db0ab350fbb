"""Jobs that must survive stops and restarts: resumable import, streaming
ingest and aggregates, and the current-state upsert."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelscope.operators import versions as ver
from reelscope.plans import loading
from reelscope.sources import catalog, resumable
from reelscope.streaming import feed


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_resumable_import_after_stops_and_a_broken_batch(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.01"
    expected = _rows(loading.import_json_catalogue(spark, d))
    target = f"{tmp_dir}/resumable"
    docs = catalog.json_docs(spark, d)
    assert resumable.run_import(docs, target, "week", max_batches=2) == 2
    done = resumable.committed_batches(spark, target)
    assert len(done) == 2
    # Simulate a run that died inside the next batch: part of its output landed
    # but no progress record was written.
    keys = sorted({int(r[0]) for r in docs.select(
        F.floor(F.unix_micros("received_at") / F.lit(7 * 86_400_000_000))).collect()})
    broken = [k for k in keys if k not in done][0]
    (loading.import_json_catalogue(spark, d).limit(5).withColumn("kind", F.lit("title"))
     .write.partitionBy("kind", "platform")
     .parquet(f"{target}/batches/batch={broken}/attempt=interrupted"))
    assert resumable.run_import(docs, target, "week", max_batches=1) == 1
    with pytest.raises(ValueError):
        resumable.run_import(docs, target, "day")
    loading.resume_json_import(spark, d, target=target, unit="week")
    assert _rows(resumable.read_titles(spark, target)) == expected
    assert resumable.run_import(docs, target, "week") == 0
    bad = resumable.read_quarantine(spark, target)
    assert bad.count() == bad.select("doc_id").distinct().count()


def _split_feed(spark, data_dir, folder, parts):
    table = pq.read_table(f"{data_dir}/catalog_json_docs.parquet").sort_by("received_at")
    n = table.num_rows
    cuts = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        paths.append((path, table.slice(cuts[i], cuts[i + 1] - cuts[i])))
    return paths


def test_resumed_import_loads_documents_that_arrive_late(spark, tmp_dir):
    """Made-up feed: a second document arrives within an interval that was loaded before."""
    import datetime as dt
    at = dt.datetime(2026, 3, 2, 9)
    schema = "doc_id long, platform string, file_name string, received_at timestamp, body string"
    rows = [(1, "aurora", "f", at, '{"show_id": "a"}'), (2, "aurora", "f", at, "[]"), (3, "aurora", "f", at, "{"),
            (4, "aurora", "f", at + dt.timedelta(hours=3), '{"show_id": "b"}')]
    for seen, written in ((3, 1), (4, 1), (4, 0)):
        docs = spark.createDataFrame(rows[:seen], schema)
        assert resumable.run_import(docs, f"{tmp_dir}/out") == written
        assert sorted(r.doc_id for r in resumable.read_titles(spark, f"{tmp_dir}/out").collect()) == [1, 4][:seen - 2]
        assert [r.doc_id for r in resumable.read_quarantine(spark, f"{tmp_dir}/out").collect()] == [3]


def test_streaming_ingest_resumes_without_loss_or_duplicates(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.01"
    expected = _rows(loading.import_json_catalogue(spark, d))
    source = f"{tmp_dir}/feed"
    os.makedirs(source)
    target = f"{tmp_dir}/ingest"
    checkpoint = f"{target}/_checkpoint"
    parts = _split_feed(spark, d, source, 3)
    for i, (path, table) in enumerate(parts):
        pq.write_table(table, path)
        feed.start_ingest(feed.read_feed(spark, source), target, checkpoint).awaitTermination()
        if i == 1:
            # Simulate a crash after the sink wrote but before the batch was
            # committed: drop the last commit record; the batch is replayed.
            commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
            os.remove(f"{checkpoint}/commits/{commits[-1]}")
            crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
            if os.path.exists(crc):
                os.remove(crc)
            feed.start_ingest(feed.read_feed(spark, source), target, checkpoint).awaitTermination()
    assert _rows(feed.read_ingested(spark, target)) == expected
    bad = feed.read_ingest_quarantine(spark, target)
    assert bad.count() == bad.select("doc_id").distinct().count()


def test_streaming_counts_resume_without_recounting(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.01"
    titles = loading.import_json_catalogue(spark, d)
    from reelscope.operators import aggregates as agg
    expected = _rows(agg.count_pieces(titles, "country").select("platform", "country", "n"))
    source = f"{tmp_dir}/feed"
    os.makedirs(source)
    target = f"{tmp_dir}/counts"
    for path, table in _split_feed(spark, d, source, 3):
        pq.write_table(table, path)
        feed.start_aggregate(feed.titles_per_country_stream(feed.read_feed(spark, source)), f"{target}/result",
                             f"{target}/_checkpoint").awaitTermination()
    result = feed.titles_per_country_stream(feed.read_feed(spark, source))
    got = feed.read_aggregate(spark, f"{target}/result", result, ["platform", "country"]).select("platform", "country", "n")
    assert _rows(got) == expected


def test_daily_arrivals_count_late_documents(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.01"
    source = f"{tmp_dir}/feed"
    os.makedirs(source)
    target = f"{tmp_dir}/arrivals"
    parts = _split_feed(spark, d, source, 2)
    # Deliver the later half first, then the earlier half: every document of
    # the second delivery is late and must still update its day.
    for path, table in reversed(parts):
        pq.write_table(table, path)
        feed.start_aggregate(feed.daily_arrivals_stream(feed.read_feed(spark, source)), f"{target}/result",
                             f"{target}/_checkpoint").awaitTermination()
    got = feed.read_aggregate(spark, f"{target}/result",
                              feed.daily_arrivals_stream(feed.read_feed(spark, source)), ["platform", "arrival_day"])
    assert got.agg(F.sum("docs")).first()[0] == catalog.json_docs(spark, d).count()
    assert got.count() == got.select("platform", "arrival_day").distinct().count()


def test_upsert_is_idempotent_and_order_free(spark, data_root, tmp_dir):
    d = f"{data_root}/sf0.01"
    rows = catalog.titles(spark, d)
    expected = _rows(ver.current_state(rows))
    one = f"{tmp_dir}/one"
    assert ver.upsert_current_state(rows, one) == 1
    assert ver.upsert_current_state(rows, one) == 1
    assert _rows(ver.read_current_state(spark, one)) == expected
    split = f"{tmp_dir}/split"
    late = rows.where(F.col("record_id") % 3 == 0)
    early = rows.where(F.col("record_id") % 3 != 0)
    ver.upsert_current_state(late, split)
    ver.upsert_current_state(early, split)
    ver.upsert_current_state(late, split)
    assert _rows(ver.read_current_state(spark, split)) == expected


def test_streaming_jobs_on_an_empty_feed(spark, tmp_dir):
    from reelscope.plans import streams
    # An empty feed table: the jobs return empty results with their columns.
    empty = spark.createDataFrame([], "doc_id long, platform string, file_name string, "
                                      "received_at timestamp, body string")
    empty.write.parquet(f"{tmp_dir}/data/catalog_json_docs.parquet")
    d = f"{tmp_dir}/data"
    assert streams.streaming_titles_per_country(spark, d).columns == ["platform", "country", "n"]
    assert streams.streaming_daily_arrivals(spark, d).count() == 0
    assert streams.streaming_json_ingest(spark, d).count() == 0


def test_streaming_jobs_read_a_folder_table(spark, data_root, tmp_dir):
    from reelscope.plans import streams
    d = f"{data_root}/sf0.001"
    spark.read.parquet(f"{d}/catalog_json_docs.parquet").repartition(3).write.parquet(
        f"{tmp_dir}/data/catalog_json_docs.parquet")
    expected = _rows(loading.import_json_catalogue(spark, d))
    assert _rows(streams.streaming_json_ingest(spark, f"{tmp_dir}/data")) == expected
