"""Keeping the published listing table up to date as batches arrive.

New listings are added with their place's job-seeker total as it stands. New
API responses change the totals of some places; only the listings of those
places are corrected. Nothing is changed in place: a batch writes its new and
corrected rows as one more piece, and a list says for each place which pieces
hold its valid rows. The list counts once its version is committed, so a
batch that stops midway leaves the table as it was and can run again.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.operators import reconcile as rc
from placeweave.operators import standardize as st
from placeweave.plans.columns import LISTINGS_UNEMPLOYMENT_COLUMNS
from placeweave.plans.context import Inputs
from placeweave.sources.state import commit_marker, latest_version, version_path
from placeweave.sources.tables import read_table, shared_folder, write_table

TOTALS = "place string, annual_unemployment long"
VALID = "place string, piece int, rows long"
REPORT = "batch date, added long, corrected long, total long, records int"


def place_key() -> Column:
    """A place's two IDs as one text, empty where one of them is missing."""
    return F.coalesce(F.concat("district_id", F.lit("|"), "neighborhood_id"), F.lit(""))


def place_totals(records: DataFrame, official: DataFrame, sentinel: str = st.SENTINEL) -> DataFrame:
    """Job seekers per place from the latest ``records``."""
    kept = st.add_name_keys(st.standardize_unemployment(st.filter_sentinels(records, ["Nom_Districte", "Nom_Barri"], sentinel)))
    placed = rc.with_ids(rc.reconcile(kept, official))
    return placed.groupBy(place_key().alias("place")).agg(F.sum("count").cast("long").alias("annual_unemployment"))


class PublishedListings:
    """The published listing table in ``root``, to which batches are applied."""

    def __init__(self, spark: SparkSession, root: str, portal: DataFrame, official: DataFrame, city: str = st.HUB_CITY) -> None:
        self.spark, self.root, self.portal, self.official, self.city = spark, root, portal, official, city

    def _part(self, version: int, name: str) -> str:
        return version_path(self.root, version, name)

    def _read(self, version: int | None, name: str, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema) if not version else self.spark.read.schema(schema).parquet(self._part(version, name))

    def report(self) -> DataFrame:
        """One row per batch applied so far."""
        return self._read(latest_version(self.spark, self.root), "report", REPORT)

    def _pieces(self, valid: DataFrame) -> DataFrame | None:
        """The rows that ``valid`` (place, piece) names, with their place."""
        pieces = [r.piece for r in valid.select("piece").distinct().collect()]
        if not pieces:
            return None
        rows = self.spark.read.option("basePath", os.path.join(self.root, "pieces")).parquet(*[os.path.join(self.root, "pieces", f"piece={p}") for p in pieces])
        return rows.join(rc.broadcast_if_small(valid.select("place", "piece")), ["place", "piece"])

    def rows(self) -> DataFrame:
        """The published table as it stands."""
        found = self._pieces(self._read(latest_version(self.spark, self.root), "valid", VALID))
        if found is None:
            raise ValueError("no batch has been applied yet")
        return found.select(*LISTINGS_UNEMPLOYMENT_COLUMNS)

    def apply(self, batch: datetime.date, listings: DataFrame, pages: DataFrame) -> None:
        """Add the raw ``listings`` of ``batch`` and take in its API response
        ``pages``. A batch that was applied before changes nothing."""
        last = latest_version(self.spark, self.root)
        done = self._read(last, "report", REPORT).collect()
        if any(r.batch == batch for r in done):
            return
        version, records = (last or 0) + 1, done[-1].records if done else 0
        before, valid = self._read(records, "totals", TOTALS), self._read(last, "valid", VALID)
        totals = before

        fresh = st.unemployment_records(pages)
        if not fresh.isEmpty():
            known = fresh if not records else self.spark.read.parquet(self._part(records, "records")).unionByName(fresh)
            write_table(st.latest_record_versions(known), self._part(version, "records"))
            write_table(place_totals(read_table(self.spark, self._part(version, "records")), self.official), self._part(version, "totals"))
            totals, records = self._read(version, "totals", TOTALS), version

        rows = rc.reconcile(st.format_listings(listings, self.city), self.portal).withColumn("place", place_key())
        stale = corrected = None
        if records == version:
            old = before.withColumnRenamed("annual_unemployment", "old")
            changed = totals.join(old, "place", "full").where(~F.col("annual_unemployment").eqNullSafe(F.col("old"))).select("place")
            stale = valid.join(changed, "place", "left_semi").checkpoint()
            corrected = self._pieces(stale)
        if corrected is not None:
            rows = rows.unionByName(corrected.drop("annual_unemployment", "piece"))
        rows = rows.join(rc.broadcast_if_bounded(totals, self.official), "place", "left")
        piece = os.path.join(self.root, "pieces", f"piece={version}")
        write_table(rows.select("place", *LISTINGS_UNEMPLOYMENT_COLUMNS), piece)

        written = read_table(self.spark, piece).groupBy("place").agg(F.count(F.lit(1)).alias("rows"))
        now = written.select("place", F.lit(version).alias("piece"), "rows")
        moved = 0
        if corrected is not None:
            valid, moved = valid.join(stale, ["place", "piece"], "left_anti"), stale.agg(F.sum("rows")).first()[0]
        write_table(valid.unionByName(now).coalesce(1), self._part(version, "valid"))
        total = self._read(version, "valid", VALID).agg(F.sum("rows")).first()[0] or 0
        added = total - (done[-1].total if done else 0)
        report = [*map(tuple, done), (batch, added, moved, total, records)]
        write_table(self.spark.createDataFrame(report, REPORT).coalesce(1), self._part(version, "report"))
        commit_marker(self.spark, self.root, version)


def month_of(instant: str) -> Column:
    """The first day of an instant's UTC month, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(F.col(instant)) / 86400).cast("int")), "month")


def by_month(table: DataFrame, months: list[datetime.date], label: str) -> DataFrame:
    """The rows of ``table`` fetched in these UTC months, stored in a folder per
    ``month``, so that each month is read without the others."""
    path = shared_folder(table.sparkSession, label)
    rows = table.withColumn("month", month_of("fetched_at"))
    rows.where(F.col("month").isin(months)).write.option("compression", "zstd").partitionBy("month").parquet(path)
    return table.sparkSession.read.schema(rows.schema).parquet(path)


def incremental_publication(spark: SparkSession, raw_dir: str, state_dir: str | None = None) -> DataFrame:
    """Publish the listing table month by month, as the raw rows were fetched.

    Returns per month how many rows it added, how many earlier rows it
    corrected, and how many the table then had. With ``state_dir``, months
    applied there before are skipped. The final table is written whole to the
    exploitation zone."""
    inp = Inputs(spark, raw_dir)
    months = inp.listings.select(month_of("fetched_at").alias("m")).unionByName(inp.pages.select(month_of("fetched_at").alias("m")))
    published = PublishedListings(spark, state_dir or shared_folder(spark, "upkeep"), inp.portal, inp.official, inp.city)
    applied = {r.batch for r in published.report().collect()}
    new = [r.m for r in months.where("m is not null").distinct().orderBy("m").collect() if r.m not in applied]
    if new:
        arrived = [by_month(table, new, label) for table, label in ((inp.listings, "listings"), (inp.pages, "pages"))]
        for month in new:
            published.apply(month, *[table.where(F.col("month") == month).drop("month") for table in arrived])
    report = published.report()
    if not report.isEmpty():
        write_table(published.rows(), inp.out("incremental_publication", "exploitation", "listings_unemployment"))
    return report.select("batch", "added", "corrected", "total")
