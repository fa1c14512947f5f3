"""Audits of the raw sources: profiles, samples, drift, repeats, late data,
API fetch quality and rows that fail validation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.functions.casts import is_valid_double, is_valid_int
from placeweave.functions.dates import snapshot_date, snapshot_start_ts
from placeweave.functions.text import name_key, strip_accents
from placeweave.operators import profile as pf
from placeweave.operators import reconcile as rc
from placeweave.operators import standardize as st
from placeweave.operators.similar_names import most_similar
from placeweave.plans.context import Inputs
from placeweave.sources.tables import read_table, write_table


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def unemployment_record_rows(pages: DataFrame) -> DataFrame:
    """The records of successful responses as a table, repeats included."""
    return pages.where(F.col("success")).select(F.inline(F.col("result.records")))


def profiled_tables(inp: Inputs) -> list[tuple[str, DataFrame]]:
    return [
        ("listing_snapshot", inp.listings),
        ("income_row", inp.income),
        ("official_lookup", inp.official),
        ("portal_lookup", inp.portal),
        ("unemployment_records", unemployment_record_rows(inp.pages)),
    ]


def profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Type, null count and exact distinct count of every column of every source."""
    return _union([pf.profile_columns(df, name) for name, df in profiled_tables(Inputs(spark, raw_dir))])


def approx_profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The column profile with HyperLogLog++ distinct estimates: one pass, no expansion."""
    return _union([pf.approx_profile_columns(df, name) for name, df in profiled_tables(Inputs(spark, raw_dir))])


def sample_values(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """First ``k`` distinct values of every text column, null first then by code point."""
    parts = [pf.sample_values(df, name, k) for name, df in profiled_tables(Inputs(spark, raw_dir))]
    return _union([p for p in parts if p is not None])


def compare_spellings(spark: SparkSession, raw_dir: str, k: int = 100) -> DataFrame:
    """First ``k`` distinct raw neighbourhood names per source, sorted, for
    comparing how each source spells places."""
    inp = Inputs(spark, raw_dir)
    names = _union([
        inp.listings.select(F.lit("listings").alias("source"), F.col("neighborhood")),
        inp.income.select(F.lit("income").alias("source"), F.col("neighborhood_name").alias("neighborhood")),
        unemployment_record_rows(inp.pages).select(F.lit("unemployment").alias("source"), F.col("Nom_Barri").alias("neighborhood")),
        inp.official.select(F.lit("official").alias("source"), "neighborhood"),
        inp.portal.select(F.lit("portal").alias("source"), "neighborhood"),
    ])
    return pf.first_distinct_values(names, ["source"], "neighborhood", k)


def snapshot_file_stats(spark: SparkSession, raw_dir: str, city: str = st.HUB_CITY) -> DataFrame:
    return Inputs(spark, raw_dir).listings.groupBy("source_file").agg(
        snapshot_date(F.first("source_file")).alias("snapshot_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("propertyCode").alias("distinct_codes"),
        F.count_if(F.col("municipality") == F.lit(city)).alias("hub_rows"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


OPTIONAL_LISTING_FIELDS = [
    "externalReference",
    "floor",
    "hasLift",
    "parkingSpace",
    "parkingSpace.parkingSpacePrice",
    "detailedType.subTypology",
]


def snapshot_field_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per snapshot file and optional field: rows and rows where it is present."""
    per_file = Inputs(spark, raw_dir).listings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.col(f)).alias(f"p{i}") for i, f in enumerate(OPTIONAL_LISTING_FIELDS)],
    )
    entries = ", ".join(f"'{f}', p{i}" for i, f in enumerate(OPTIONAL_LISTING_FIELDS))
    return per_file.selectExpr(
        "source_file", f"stack({len(OPTIONAL_LISTING_FIELDS)}, {entries}) AS (field, present)", "rows"
    ).select("source_file", "field", "rows", "present")


def duplicate_row_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact repeated rows per raw table, nested values compared whole."""
    inp = Inputs(spark, raw_dir)
    names = ["listing_snapshot", "income_row", "unemployment_page", "official_lookup", "portal_lookup"]
    return _union([pf.repeated_rows(inp.raw(n), n) for n in names])


def late_arrival_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per snapshot file: rows, rows ingested a day or more after the snapshot
    date, and the largest lateness in whole days."""
    micros = F.unix_micros("fetched_at") - F.unix_micros(snapshot_start_ts())
    lateness = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    return (
        Inputs(spark, raw_dir)
        .listings.select("source_file", lateness.alias("lateness_days"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lateness_days") >= 1).alias("late_rows"),
            F.max("lateness_days").alias("max_lateness_days"),
        )
    )


def page_fetch_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per request URL: stored responses, failures, distinct fetches, and
    records whose head count changed between that URL's successful fetches."""
    pages = Inputs(spark, raw_dir).pages
    per_url = pages.groupBy("request_url").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~F.col("success")).alias("failed"),
        F.count_distinct("fetched_at").alias("fetches"),
    )
    records = pages.where(F.col("success")).select("request_url", F.inline(F.col("result.records")))
    per_record = records.groupBy("request_url", "_id").agg(
        (F.count_distinct("Nombre") + F.max(F.col("Nombre").isNull().cast("int"))).alias("values")
    )
    revised = per_record.groupBy("request_url").agg(F.count_if(F.col("values") >= 2).alias("revised_records"))
    return per_url.join(revised, "request_url", "left").select(
        "request_url", "responses", "failed", "fetches", F.coalesce("revised_records", F.lit(0)).alias("revised_records")
    )


def lenient_cast_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw text column cast to a number: values present and values that fail."""
    inp = Inputs(spark, raw_dir)
    specs = {
        "income": (inp.income, [("data_year", "int"), ("residents", "int"), ("income_index", "double")]),
        "unemployment": (unemployment_record_rows(inp.pages), [("Any", "int"), ("Mes", "int"), ("Nombre", "int")]),
    }
    parts = []
    for source, (df, cols) in specs.items():
        aggs, entries = [], []
        for i, (c, t) in enumerate(cols):
            valid = is_valid_int(c) if t == "int" else is_valid_double(c)
            aggs += [F.count(c).alias(f"n{i}"), F.count_if(~valid).alias(f"f{i}")]
            entries.append(f"'{source}', '{c}', '{t}', n{i}, f{i}")
        parts.append(df.agg(*aggs).selectExpr(
            f"stack({len(cols)}, {', '.join(entries)}) AS (source, column, target_type, non_null_values, failed_values)"
        ))
    return _union(parts)


def listing_validation_quarantine(spark: SparkSession, raw_dir: str, city: str = st.HUB_CITY) -> DataFrame:
    """Split raw listing rows: kept rows are written as formatted listings, the
    rest to a quarantine table with the first reason that applies."""
    inp = Inputs(spark, raw_dir)
    reason = (
        F.when(F.col("municipality").isNull() | (F.col("municipality") != F.lit(city)), "other_municipality")
        .when(F.col("district").isNull() | F.col("neighborhood").isNull(), "incomplete_key")
    )
    quarantine = inp.listings.select(
        "propertyCode", "source_file", "fetched_at", "municipality", "district", "neighborhood", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    path = inp.out("listing_validation_quarantine", "quarantine", "listings")
    kept = inp.out("listing_validation_quarantine", "formatted", "listings")
    # The two tables are independent: write them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=2) as pool:
        for done in [pool.submit(write_table, inp.formatted_listings(), kept), pool.submit(write_table, quarantine, path)]:
            done.result()
    return read_table(spark, path)


def income_validation_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Income lines that will not reconcile or whose numbers do not parse,
    with one flag per problem; written to a quarantine table."""
    inp = Inputs(spark, raw_dir)
    keys = rc.broadcast_if_small(inp.official.select(*rc.KEYS).distinct().withColumn("_known", F.lit(True)))
    lines = inp.income.withColumns({"district_n": name_key("district_name"), "neighborhood_n": name_key("neighborhood_name")})
    flagged = lines.join(keys, rc.KEYS, "left").select(
        "source_file", "data_year", "district_name", "neighborhood_name", "tract_code",
        (F.col("district_n").isNull() | F.col("neighborhood_n").isNull()).alias("no_key"),
        (F.col("district_n").isNotNull() & F.col("neighborhood_n").isNotNull() & F.col("_known").isNull()).alias("unmatched"),
        (~F.coalesce(is_valid_int("data_year"), F.lit(False))).alias("bad_year"),
        (~F.coalesce(is_valid_double("income_index"), F.lit(False))).alias("bad_income"),
        (~F.coalesce(is_valid_int("residents"), F.lit(False))).alias("bad_population"),
    ).where("no_key OR unmatched OR bad_year OR bad_income OR bad_population")
    path = inp.out("income_validation_report", "quarantine", "income")
    write_table(flagged, path)
    return read_table(spark, path)


def normalize_place_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every distinct raw place spelling with its accent-free form and name key."""
    inp = Inputs(spark, raw_dir)
    records = unemployment_record_rows(inp.pages)
    raw = _union([
        inp.listings.select(F.col("district").alias("raw_name")),
        inp.listings.select(F.col("neighborhood").alias("raw_name")),
        inp.income.select(F.col("district_name").alias("raw_name")),
        inp.income.select(F.col("neighborhood_name").alias("raw_name")),
        records.select(F.col("Nom_Districte").alias("raw_name")),
        records.select(F.col("Nom_Barri").alias("raw_name")),
    ]).where(F.col("raw_name").isNotNull()).distinct()
    return raw.select("raw_name", strip_accents("raw_name").alias("accent_free"), name_key("raw_name").alias("name_key"))


def unmatched_name_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Name keys in a formatted source but on no crosswalk line, and crosswalk
    keys no source row uses, at district and neighbourhood level."""
    inp = Inputs(spark, raw_dir)
    pairs = [
        ("listings", inp.formatted_listings(), inp.portal),
        ("income", inp.formatted_income(), inp.official),
        ("unemployment", inp.formatted_unemployment(), inp.official),
    ]
    parts = []
    for source, data, lookup in pairs:
        for level, keys in (("district", ["district_n"]), ("neighborhood", rc.KEYS)):
            u = rc.unmatched_keys(data.select(*keys), lookup.select(*keys), keys)
            if level == "district":
                u = u.withColumn("neighborhood_n", F.lit(None).cast("string"))
            parts.append(u.select(F.lit(source).alias("source"), F.lit(level).alias("level"), "side", "district_n", "neighborhood_n", "rows"))
    return _union(parts)


def lookup_key_uniqueness_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Crosswalk keys on more than one line, with how many distinct IDs they carry."""
    inp = Inputs(spark, raw_dir)
    parts = []
    for name, lookup in (("official", inp.official), ("portal", inp.portal)):
        parts.append(
            lookup.groupBy(*rc.KEYS)
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("district_id", "neighborhood_id").alias("distinct_ids"))
            .where(F.col("lines") >= 2)
            .select(F.lit(name).alias("lookup"), *rc.KEYS, "lines", "distinct_ids")
        )
    return _union(parts)


def crosswalk_id_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per neighbourhood ID: lines in each crosswalk, distinct portal keys, and
    whether both crosswalks give it the same set of labels."""
    inp = Inputs(spark, raw_dir)
    official = inp.official.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("official_lines"),
        F.array_sort(F.collect_set("neighborhood_n_reconciled")).alias("o_labels"),
    )
    portal = inp.portal.groupBy("neighborhood_id").agg(
        F.count(F.lit(1)).alias("portal_lines"),
        F.count_distinct("neighborhood_n").alias("portal_keys"),
        F.array_sort(F.collect_set("neighborhood_n_reconciled")).alias("p_labels"),
    )
    both = official.join(portal, "neighborhood_id", "full")
    return both.select(
        "neighborhood_id",
        F.coalesce("official_lines", F.lit(0)).alias("official_lines"),
        F.coalesce("portal_lines", F.lit(0)).alias("portal_lines"),
        F.coalesce("portal_keys", F.lit(0)).alias("portal_keys"),
        F.when(F.col("o_labels").isNotNull() & F.col("p_labels").isNotNull(), F.col("o_labels") == F.col("p_labels")).alias("same_label"),
    )


def lookup_key_recompute_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per crosswalk line: do the stored keys equal the keys of the raw names?"""
    inp = Inputs(spark, raw_dir)
    parts = []
    for name, lookup in (("official", inp.official), ("portal", inp.portal)):
        parts.append(lookup.select(
            F.lit(name).alias("lookup"), "district", "neighborhood", "district_n", "neighborhood_n",
            F.coalesce(F.col("district_n") == name_key("district"), F.lit(False)).alias("district_ok"),
            F.coalesce(F.col("neighborhood_n") == name_key("neighborhood"), F.lit(False)).alias("neighborhood_ok"),
        ))
    return _union(parts)


def raw_name_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per source, reconciled neighbourhood ID and raw spelling: how many rows."""
    inp = Inputs(spark, raw_dir)
    parts = []
    for source, df in (("listings", inp.reconciled_listings()), ("income", inp.income_extended()), ("unemployment", inp.unemployment_reconciled())):
        parts.append(df.groupBy("neighborhood_id", "neighborhood").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(source).alias("source"), "neighborhood_id", "neighborhood", "rows"))
    return _union(parts)


def listing_funnel_by_snapshot(spark: SparkSession, raw_dir: str, city: str = st.HUB_CITY) -> DataFrame:
    """Per snapshot file: rows read, hub-city rows, rows kept by formatting
    (hub city, both names present) and kept rows whose keys are on a portal
    crosswalk line, with the reconciled share of kept rows. Shows on which day
    listings are lost and at which step."""
    inp = Inputs(spark, raw_dir)
    known = rc.broadcast_if_small(inp.portal.select(*rc.KEYS).distinct().withColumn("_known", F.lit(True)))
    hub = F.col("municipality") == F.lit(city)
    kept = hub & st.complete_names()
    rows = st.add_name_keys(inp.listings).join(known, rc.KEYS, "left")
    out = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(hub).alias("hub_rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(kept & F.col("_known").isNotNull()).alias("reconciled_rows"),
    )
    return out.select(
        "source_file", snapshot_date().alias("snapshot_date"), "rows_read", "hub_rows", "kept_rows", "reconciled_rows",
        F.when(F.col("kept_rows") > 0, F.col("reconciled_rows") / F.col("kept_rows")).alias("reconciled_share"),
    )


def crosswalk_coverage_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per formatted source and district key: rows, rows whose (district,
    neighbourhood) keys reconcile, distinct neighbourhood keys and how many of
    them reconcile. Points crosswalk maintenance at the districts that lose
    the most rows."""
    inp = Inputs(spark, raw_dir)
    parts = []
    for source, data, lookup in (
        ("listings", inp.formatted_listings(), inp.portal),
        ("income", inp.formatted_income(), inp.official),
        ("unemployment", inp.formatted_unemployment(), inp.official),
    ):
        known = rc.broadcast_if_small(lookup.select(*rc.KEYS).distinct().withColumn("_known", F.lit(True)))
        rows = data.select(*rc.KEYS).join(known, rc.KEYS, "left")
        matched = F.col("_known").isNotNull()
        per_key = rows.groupBy(*rc.KEYS).agg(F.count(F.lit(1)).alias("rows"), F.max(matched.cast("int")).alias("m"))
        parts.append(
            per_key.groupBy("district_n").agg(
                F.sum("rows").cast("long").alias("rows"),
                F.sum(F.col("rows") * F.col("m")).cast("long").alias("matched_rows"),
                F.count(F.lit(1)).alias("keys"),
                F.sum("m").cast("long").alias("matched_keys"),
            ).select(F.lit(source).alias("source"), "district_n", "rows", "matched_rows", "keys", "matched_keys")
        )
    return _union(parts)


def crosswalk_suggestions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The most similar place of either crosswalk for every place name that the
    source's own crosswalk lacks, with their edit distance."""
    inp = Inputs(spark, raw_dir)
    missing = unmatched_name_keys(spark, raw_dir).where("level = 'neighborhood' and side = 'data_only'").checkpoint()
    ids = F.struct("district_id", "neighborhood_id").alias("value")
    known = inp.official.unionByName(inp.portal).select(F.col("neighborhood_n").alias("name"), F.col("district_n").alias("area"), ids)
    place = F.struct("district_n", "neighborhood_n")
    names = missing.select(place.alias("id"), F.col("neighborhood_n").alias("name"), F.col("district_n").alias("area")).distinct()
    return missing.withColumn("id", place).join(most_similar(names, known.where("neighborhood_n is not null")), "id", "left").select(
        "source", "district_n", "neighborhood_n", "rows", F.col("found.name").alias("suggested_name"),
        F.col("found.value.district_id").alias("suggested_district_id"), F.col("found.value.neighborhood_id").alias("suggested_neighborhood_id"), "distance",
    )
