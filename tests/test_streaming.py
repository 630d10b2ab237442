"""Streaming jobs against their batch forms, and restarts."""

import json
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from loomcast.operators import records, stored_trends, trends
from loomcast.streaming import consumers, trend_job, trend_state
from loomcast.sources import kafka
from loomcast.sources.messages import read_log, read_log_stream, table_path

from conftest import data_dir

FOLDER = "sf0.001"
COLS = ["window_start", "window_end", "category", "total_sales", "trend_window_minutes"]


def test_trend_stream_equals_backfill_and_restart_adds_nothing(spark, tmp_path):
    log_path = table_path(data_dir(FOLDER), "order_messages")
    work = str(tmp_path / "job")
    streamed = trend_job.replay_trends(spark, log_path, work).select(*COLS)
    batch = trends.window_sales(trends.accepted_orders(read_log(spark, log_path))).select(*COLS)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    # A restart on the same checkpoint finds no new input and writes nothing new.
    before = spark.read.parquet(os.path.join(work, "output", "trends")).count()
    trend_job.start_trend_job(spark, log_path, os.path.join(work, "output"), os.path.join(work, "checkpoint"),
                              control_dir=os.path.join(work, "control"), available_now=True).awaitTermination()
    assert spark.read.parquet(os.path.join(work, "output", "trends")).count() == before
    recs = spark.read.parquet(os.path.join(work, "output", "recommendation_records"))
    assert recs.count() == before


def newest_first(spark, folder, log, parts=4):
    """Land a log as files in an order that reverses time, one per stream batch."""
    rows = log.select("*", F.ntile(parts).over(Window.orderBy(F.desc("timestamp"))).alias("part")).persist()
    for part in range(1, parts + 1):
        rows.filter(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        yield part


def test_no_order_is_lost_however_late_it_lands(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "order_messages"))
    landed, work = str(tmp_path / "landed"), str(tmp_path / "job")
    for part in newest_first(spark, landed, log):
        # The job is stopped and replayed to the end after every file.
        streamed = trend_job.replay_trends(spark, landed, work).select(*COLS)
    batch = trends.window_sales(trends.accepted_orders(log)).select(*COLS)
    rounded = [df.withColumn("total_sales", F.round("total_sales", 6)) for df in (streamed, batch)]
    assert rounded[0].exceptAll(rounded[1]).isEmpty() and rounded[1].exceptAll(rounded[0]).isEmpty()
    assert part == 4


def test_totals_and_copies_are_known_without_earlier_output(spark, tmp_path):
    """Each file's batch writes to a folder of its own, so what it knows of earlier orders and
    of copies comes from the kept state alone."""
    log = read_log(spark, table_path(data_dir("odd"), "order_messages"))
    landed, control, ckpt = (str(tmp_path / name) for name in ("landed", "control", "checkpoint"))
    spark.createDataFrame([], trend_job.HEARTBEAT_SCHEMA).write.parquet(control)
    half = F.col("offset") % 2
    slices = [log.where(half == 0), log.where(half == 1), log.where("offset % 3 = 0")]  # the last holds copies only
    written = []
    for number, part in enumerate(slices):
        part.coalesce(1).write.mode("append").parquet(landed)
        trend_job.signal_end_of_input(spark, control, landed)
        out = str(tmp_path / f"out{number}")
        trend_job.start_trend_job(spark, landed, out, ckpt, control_dir=control, available_now=True).awaitTermination()
        written.append(trend_job.emitted_trends(spark, out).select(*COLS))
    whole = {tuple(r)[:3]: r.total_sales for r in trends.window_sales(trends.accepted_orders(log)).select(*COLS).collect()}
    late = {tuple(r)[:3]: r.total_sales for r in written[1].collect()}
    early = {tuple(r)[:3]: r.total_sales for r in written[0].collect()}
    assert late and {**early, **late} == pytest.approx(whole, nan_ok=True)
    assert {tuple(r)[:3]: r.total_sales for r in written[2].collect()}.items() <= late.items() | early.items()
    rejected = [r for n in range(3) for r in spark.read.parquet(str(tmp_path / f"out{n}" / "quarantine")).drop("batch_id").collect()]
    assert sorted(rejected) == sorted(trends.rejected_orders(log).collect())


def test_trend_records_name_window_end_category_and_reason(spark, tmp_path):
    # Two made-up totals, one category with signs that JSON escapes.
    totals = spark.sql("""select timestamp'2025-03-01 10:00:00' window_start, timestamp'2025-03-01 10:10:00' window_end,
                          c category, cast(s as double) total_sales, 10 trend_window_minutes
                          from values ('Shoes', 12.5), ('a "b"', 0) t(c, s)""")
    trend_job.write_trend_outputs(totals, 7, str(tmp_path))
    sent, advice = ({r.key: json.loads(r.value) for r in spark.read.parquet(str(tmp_path / name)).collect()}
                    for name in ("trend_records", "recommendation_records"))
    end = "2025-03-01T10:10:00Z"
    assert sent == {f"{c}|2025-03-01T10:00:00Z": {"timestamp": end, "category": c, "total_sales": s, "trend_window_minutes": 10}
                    for c, s in (("Shoes", 12.5), ('a "b"', 0.0))}
    assert advice == {f"{c}|2025-03-01T10:00:00Z": {"timestamp": end, "category": c, "confidence_score": 0.85,
                                                    "recommendation_reason": "Trending category"} for c in ("Shoes", 'a "b"')}


@given(st.lists(st.sets(st.integers(0, 60), min_size=1), max_size=8))
def test_seen_offsets_stay_ranges(batches):
    firsts = lasts = np.array([], dtype=np.int64)
    seen = set()
    for batch in batches:
        offsets = np.array(sorted(batch), dtype=np.int64)
        new = trend_state.unseen(offsets, firsts, lasts)
        assert set(offsets[new].tolist()) == batch - seen
        if new.any():
            firsts, lasts = trend_state.add_to_ranges(offsets[new], firsts, lasts)
        seen |= batch
        assert {n for a, b in zip(firsts, lasts) for n in range(a, b + 1)} == seen
        assert (firsts[1:] > lasts[:-1] + 1).all()


def test_late_landing_files_reach_the_audit(spark, tmp_path):
    log = read_log(spark, table_path(data_dir(FOLDER), "product_messages"))
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    for _ in newest_first(spark, landed, log, 3):
        consumers.start_audit(spark, landed, "id", out, str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    streamed = consumers.read_folded(spark, os.path.join(out, "outcomes"))
    batch = records.distinct_outcomes(records.audit(log, "id"))
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_orders_land_in_slices_and_any_order(spark, tmp_path, source):
    log = read_log(spark, table_path(data_dir(source), "order_messages"))
    landed, out = str(tmp_path / "landed"), str(tmp_path / "out")
    for _ in newest_first(spark, landed, log, 3):
        consumers.start_landing(spark, landed, records.ORDER_FIELDS, out, str(tmp_path / "ckpt"),
                                available_now=True).awaitTermination()
    for streamed, batch in ((consumers.landed_orders(spark, out), records.land_orders(log)),
                            (consumers.read_folded(spark, os.path.join(out, "quarantine")), records.order_rejects(log))):
        assert streamed.columns == batch.columns
        assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_products_land_with_their_quarantine(spark, tmp_path):
    path, out = table_path(data_dir("odd"), "product_messages"), str(tmp_path / "out")
    consumers.start_landing(spark, path, records.PRODUCT_FIELDS, out, str(tmp_path / "ckpt"),
                            available_now=True).awaitTermination()
    batch = records.product_rejects(read_log(spark, path))
    streamed = consumers.read_folded(spark, os.path.join(out, "quarantine"))
    assert streamed.exceptAll(batch).isEmpty() and batch.exceptAll(streamed).isEmpty()


def test_consumer_stream_equals_batch(spark, tmp_path):
    log_path = table_path(data_dir("odd"), "order_messages")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    consumers.start_audit(spark, log_path, "order_id", out, ckpt, available_now=True).awaitTermination()
    streamed = consumers.read_folded(spark, os.path.join(out, "outcomes"))
    batch = records.distinct_outcomes(records.audit(read_log(spark, log_path), "order_id"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    dead = spark.read.parquet(os.path.join(out, "dead_letter"))
    assert dead.count() == batch.filter("status = 'decode_error'").count()
    consumers.start_audit(spark, log_path, "order_id", out, ckpt, available_now=True).awaitTermination()
    assert spark.read.parquet(os.path.join(out, "outcomes")).count() == streamed.count()


def test_jobs_take_an_envelope_stream_in_place_of_a_folder(spark, tmp_path):
    # A topic subscription yields the same envelope columns as a log folder,
    # so a stream built by the caller must give the same outcomes.
    log_path = table_path(data_dir("odd"), "product_messages")
    stream = read_log_stream(spark, log_path)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    consumers.start_audit(spark, stream, "id", out, ckpt, available_now=True).awaitTermination()
    streamed = consumers.read_folded(spark, os.path.join(out, "outcomes"))
    batch = records.distinct_outcomes(records.audit(read_log(spark, log_path), "id"))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    with pytest.raises(ValueError):
        read_log_stream(spark, read_log(spark, log_path))


def test_kafka_envelope_matches_log_schema(spark):
    assert kafka.ENVELOPE_COLUMNS == ["key", "value", "topic", "partition", "offset", "timestamp",
                                      "timestampType"]


def test_recommendations_stream_equals_batch(spark, tmp_path):
    log_path = table_path(data_dir("odd"), "trend_messages")
    out = str(tmp_path / "recs")
    consumers.start_recommendations_from_trends(spark, log_path, out, str(tmp_path / "ckpt"),
                                                available_now=True).awaitTermination()
    written = consumers.read_folded(spark, out)
    assert written.filter("size(json_object_keys(value)) <> 4").isEmpty()
    streamed = written.drop("value")
    batch = stored_trends.recommendations_from_trend_messages(read_log(spark, log_path)).distinct()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_enrichment_stream_equals_batch(spark, tmp_path):
    from loomcast.operators import catalog
    from loomcast.streaming import enrichment
    base = data_dir(FOLDER)
    versions = records.product_versions(read_log(spark, table_path(base, "product_messages")))
    out = str(tmp_path / "enriched")
    enrichment.start_order_enrichment(spark, table_path(base, "order_messages"), versions, out,
                                      str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    streamed = enrichment.enriched_orders(spark, out)
    batch = catalog.orders_with_catalog(records.land_orders(read_log(spark, table_path(base, "order_messages"))),
                                        versions).select(*streamed.columns)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_event_time_stream_reports_drops(spark, tmp_path):
    from loomcast.streaming import event_time
    log_path = table_path(data_dir(FOLDER), "order_messages")
    q = event_time.start_event_time_trends(spark, log_path, str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                           available_now=True)
    q.awaitTermination()
    drops = event_time.dropped_per_batch(q)
    assert drops and all(n >= 0 for _, n in drops)
    assert spark.read.parquet(str(tmp_path / "out" / "totals")).count() > 0
