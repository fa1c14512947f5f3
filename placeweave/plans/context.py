"""Raw inputs and derived (not yet written) tables shared by the jobs.

``Inputs`` names the raw tables of one raw directory. The derived views
(formatted sources, reconciled sources, totals, place income) are lazy
DataFrames; jobs compose them and Catalyst prunes columns and pushes filters
all the way into the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from placeweave.operators import reconcile as rc
from placeweave.operators import standardize as st
from placeweave.operators.reconcile import with_ids
from placeweave.sources.tables import output_root, read_raw, spread_input, zone_path

__all__ = ["Inputs", "with_ids"]

# Tables whose rows carry the per-row work (name keys, record unpacking).
SPREAD_TABLES = ("listing_snapshot", "unemployment_page", "income_row")


@dataclass
class Inputs:
    spark: SparkSession
    raw_dir: str
    city: str = st.HUB_CITY
    sentinel: str = st.SENTINEL
    _cache: dict = field(default_factory=dict, repr=False)

    def raw(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = read_raw(self.spark, self.raw_dir, name)
            self._cache[name] = spread_input(df) if name in SPREAD_TABLES else df
        return self._cache[name]

    @property
    def listings(self) -> DataFrame:
        return self.raw("listing_snapshot")

    @property
    def agency_ads(self) -> DataFrame:
        return self.raw("agency_listing")

    @property
    def pages(self) -> DataFrame:
        return self.raw("unemployment_page")

    @property
    def income(self) -> DataFrame:
        return self.raw("income_row")

    @property
    def official(self) -> DataFrame:
        return self.raw("official_lookup")

    @property
    def portal(self) -> DataFrame:
        return self.raw("portal_lookup")

    # ---- formatted sources -------------------------------------------------
    def formatted_listings(self) -> DataFrame:
        return st.format_listings(self.listings, self.city)

    def formatted_income(self) -> DataFrame:
        return st.format_income(self.income)

    def formatted_unemployment(self) -> DataFrame:
        return st.format_unemployment(self.pages, self.sentinel)

    # ---- reconciled sources ----------------------------------------------
    def reconciled_listings(self) -> DataFrame:
        return rc.reconcile(self.formatted_listings(), self.portal)

    def income_extended(self) -> DataFrame:
        return rc.reconcile(self.formatted_income(), self.official)

    def unemployment_reconciled(self) -> DataFrame:
        return rc.reconcile(self.formatted_unemployment(), self.official)

    def unemployment_totals(self) -> DataFrame:
        return rc.unemployment_totals(self.unemployment_reconciled())

    def listings_with_unemployment(self) -> DataFrame:
        return rc.attach_unemployment(self.reconciled_listings(), self.unemployment_totals(), self.official)

    # ---- outputs ----------------------------------------------------------
    def out(self, job: str, zone: str, table: str) -> str:
        """Where ``job`` writes ``zone``/``table`` by default."""
        return zone_path(output_root(self.spark, self.raw_dir, job), zone, table)
