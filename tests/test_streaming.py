"""Streaming jobs fed in several files, stopped and resumed from their checkpoints."""

import os

import pyarrow.parquet as pq

from placeweave.plans import publish
from placeweave.plans.history import unemployment_record_upsert
from placeweave.streaming import listings as ls
from placeweave.streaming import unemployment as us
from placeweave.streaming import withdrawals as wd
from tests.oracle import rows_of

OTHER_TABLES = ["official_lookup", "portal_lookup", "income_row"]


def split_table(src_dir, dst_dir, table, parts):
    """A raw table as a folder of ``parts`` files ordered by fetched_at, as yet unwritten."""
    os.makedirs(os.path.join(dst_dir, f"{table}.parquet"))
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("fetched_at")
    n = t.num_rows
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append((os.path.join(dst_dir, f"{table}.parquet", f"part-{i:05d}.parquet"), piece))
    return paths


def stage(src_dir, dst_dir, table, parts):
    for name in OTHER_TABLES + ["unemployment_page" if table != "unemployment_page" else "listing_snapshot"]:
        pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(dst_dir, f"{name}.parquet"))
    return split_table(src_dir, dst_dir, table, parts)


def test_ingest_resumes_without_loss_or_repeats(spark, sf_small, scratch):
    raw, run = os.path.join(scratch, "raw"), os.path.join(scratch, "run")
    os.makedirs(raw)
    pieces = stage(sf_small, raw, "listing_snapshot", 3)
    pq.write_table(pieces[0][1], pieces[0][0])
    ls.stream_listing_ingest(spark, raw, run_dir=run)  # first run sees one file, then stops
    for path, piece in pieces[1:]:
        pq.write_table(piece, path)
    out = ls.stream_listing_ingest(spark, raw, run_dir=run, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(publish.format_listings(spark, sf_small))


def test_enrichment_resumes(spark, sf_small, scratch):
    raw, run = os.path.join(scratch, "raw"), os.path.join(scratch, "run")
    os.makedirs(raw)
    pieces = stage(sf_small, raw, "listing_snapshot", 2)
    pq.write_table(pieces[0][1], pieces[0][0])
    ls.stream_listing_enrichment(spark, raw, run_dir=run)
    pq.write_table(pieces[1][1], pieces[1][0])
    out = ls.stream_listing_enrichment(spark, raw, run_dir=run)
    assert rows_of(out) == rows_of(publish.listings_with_unemployment(spark, sf_small))


def test_dedup_over_several_batches(spark, sf_small, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for path, piece in stage(sf_small, raw, "listing_snapshot", 4):
        pq.write_table(piece, path)
    keys = ["propertyCode", "source_file", "fetched_at"]
    many = ls.stream_listing_dedup(spark, raw, max_files_per_trigger=1).select(*keys)
    one = ls.stream_listing_dedup(spark, sf_small).select(*keys)
    assert rows_of(many) == rows_of(one)
    assert many.count() == many.select("propertyCode", "source_file").distinct().count()


def test_dedup_keeps_the_earliest_row_that_arrives_last(spark, sf_small, scratch):
    """Files arrive newest first, so each later batch brings earlier rows."""
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    keys = ["propertyCode", "source_file", "fetched_at"]
    for path, piece in reversed(stage(sf_small, raw, "listing_snapshot", 3)):
        pq.write_table(piece, path)
        many = ls.stream_listing_dedup(spark, raw, run_dir=os.path.join(scratch, "run"))
    assert rows_of(many.select(*keys)) == rows_of(ls.stream_listing_dedup(spark, sf_small).select(*keys))


def test_daily_price_resumes_in_any_order(spark, sf_small, scratch):
    """Files arrive newest first, and each call goes on where the last one stopped."""
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for path, piece in reversed(stage(sf_small, raw, "listing_snapshot", 3)):
        pq.write_table(piece, path)
        many = ls.stream_daily_price_by_neighbourhood(spark, raw, max_files_per_trigger=1)
    assert rows_of(many) == rows_of(ls.stream_daily_price_by_neighbourhood(spark, sf_small))


def test_replaced_input_starts_over(spark, sf_small, scratch):
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    (path, piece), = stage(sf_small, raw, "listing_snapshot", 1)
    for rows in (piece.slice(0, 900), piece.slice(500, 300)):
        pq.write_table(rows, path)
        got = ls.stream_listing_ingest(spark, raw)
        assert rows_of(got) == rows_of(publish.format_listings(spark, raw))


def test_record_upsert_stream_in_pieces(spark, sf_small, scratch):
    raw, run = os.path.join(scratch, "raw"), os.path.join(scratch, "run")
    os.makedirs(raw)
    pieces = stage(sf_small, raw, "unemployment_page", 3)
    # Newest responses first: an older refetch arriving later must not win.
    for path, piece in reversed(pieces):
        pq.write_table(piece, path)
        out = us.stream_unemployment_records(spark, raw, run_dir=run)
    assert rows_of(out) == rows_of(unemployment_record_upsert(spark, sf_small))


def test_withdrawal_alerts_are_raised_once(spark, sf_small, scratch):
    """Each run adds a file; an alert keeps the number of the run that raised it."""
    raw, run = os.path.join(scratch, "raw"), os.path.join(scratch, "run")
    os.makedirs(raw)
    raised = {}
    for number, (path, piece) in enumerate(stage(sf_small, raw, "listing_snapshot", 3), start=1):
        pq.write_table(piece, path)
        out = wd.stream_withdrawal_alerts(spark, raw, run_dir=run)
        alerts = spark.read.parquet(os.path.join(run, "alerts", f"v={number}", "data"))
        now = {(r.propertyCode, r.last_seen): r.run for r in alerts.collect()}
        assert all(r == raised.get(key, number) for key, r in now.items())
        raised |= now
    assert set(raised.values()) == {1, 2, 3}
    whole = rows_of(wd.stream_withdrawal_alerts(spark, sf_small))
    assert rows_of(out) == whole
    # A restart without new rows raises nothing.
    assert rows_of(wd.stream_withdrawal_alerts(spark, raw, run_dir=run)) == whole
    assert spark.read.parquet(os.path.join(run, "alerts", "v=4", "data")).where("run = 4").count() == 0
