"""Standardise raw sources into formatted tables.

Each source keeps its raw place names and gains two name keys
(``district_n``, ``neighborhood_n``). Casts are lenient: text that is not a
valid number becomes null. Filters run on raw columns so that Spark pushes
them into the Parquet scan: a name key is null exactly when its raw name is
null, so "both keys present" is tested on the raw names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placeweave.functions.casts import lenient_double, lenient_int
from placeweave.functions.text import name_key

HUB_CITY = "Rocafosca"
SENTINEL = "No consta"
KEY_COLUMNS = ("district_n", "neighborhood_n")

# Counts delivered by the portal as 64-bit integers, stored as int.
LISTING_DOUBLE_COLUMNS = ("price", "priceByArea", "size", "latitude", "longitude")
LISTING_INT_COLUMNS = ("numPhotos", "rooms", "bathrooms")

RECORD_FIELDS = (
    "Codi_Districte",
    "Sexe",
    "Nom_Districte",
    "Demanda_ocupacio",
    "Nom_Barri",
    "Mes",
    "Codi_Barri",
    "Seccio_Censal",
    "Nombre",
    "_id",
    "Any",
)


def add_name_keys(df: DataFrame, district: str = "district", neighborhood: str = "neighborhood") -> DataFrame:
    """Append district_n and neighborhood_n, keeping the raw names."""
    return df.withColumns({"district_n": name_key(district), "neighborhood_n": name_key(neighborhood)})


def filter_municipality(df: DataFrame, city: str = HUB_CITY) -> DataFrame:
    """Rows whose raw municipality equals ``city`` exactly; null is dropped."""
    return df.where(F.col("municipality") == F.lit(city))


def complete_names(district: str = "district", neighborhood: str = "neighborhood") -> Column:
    """True when both raw names, and hence both name keys, are non-null."""
    return F.col(district).isNotNull() & F.col(neighborhood).isNotNull()


def filter_complete_keys(df: DataFrame, keys: Iterable[str] = KEY_COLUMNS) -> DataFrame:
    return df.dropna(subset=list(keys))


def filter_sentinels(df: DataFrame, cols: Iterable[str], value: str = SENTINEL) -> DataFrame:
    """Drop rows where any of ``cols`` is null or exactly ``value``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & (F.col(c) != F.lit(value))
    return df.where(cond)


def drop_source_ids(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.drop(*cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """N-way UNION ALL by column name; missing columns and struct fields become null."""
    dfs = list(dfs)
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def flatten_structs(df: DataFrame) -> DataFrame:
    """Struct columns become one column per field, named 'parent.child'.
    A null parent gives null children."""
    cols: list[Column] = []
    for f in df.schema.fields:
        if f.dataType.typeName() == "struct":
            for sub in f.dataType.fields:
                cols.append(F.col(f.name).getField(sub.name).alias(f"{f.name}.{sub.name}"))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def standardize_listings(df: DataFrame) -> DataFrame:
    """Portal counts become int, and measures double, whatever type the files
    gave them; every other column keeps its value and place."""
    types = dict.fromkeys(LISTING_INT_COLUMNS, "int") | dict.fromkeys(LISTING_DOUBLE_COLUMNS, "double")
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in df.columns})


def format_listings(raw: DataFrame, city: str = HUB_CITY) -> DataFrame:
    """Hub-city listing rows with complete name keys, repeats kept."""
    kept = filter_municipality(raw, city).where(complete_names())
    return add_name_keys(standardize_listings(kept))


def standardize_income(raw: DataFrame) -> DataFrame:
    """Rename and cast the income CSV columns; codes and file name are dropped.
    ``average_family_income`` is an index (city = 100), not money."""
    return raw.select(
        F.col("district_name").alias("district"),
        lenient_int("data_year").alias("year"),
        F.col("neighborhood_name").alias("neighborhood"),
        F.col("tract_code").alias("tract"),
        lenient_double("income_index").alias("average_family_income"),
        lenient_int("residents").alias("population"),
    )


def format_income(raw: DataFrame) -> DataFrame:
    """Every income line with complete names, 'No consta' lines included."""
    kept = raw.where(complete_names("district_name", "neighborhood_name"))
    return add_name_keys(standardize_income(kept))


def unemployment_records(pages: DataFrame) -> DataFrame:
    """Records of successful API responses, one row each, with the response's
    request_url and fetched_at; repeats across responses included."""
    return pages.where(F.col("success")).select(
        "request_url", "fetched_at", F.inline(F.col("result.records"))
    )


def latest_record_versions(records: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per record ``_id``: the version from the latest response, then
    from the greater request URL, then the greater row, so the choice is repeatable
    (with ``copies``, how many stored versions there were, if asked).
    Aggregated with max_by, which combines map-side before the shuffle."""
    payload = [c for c in records.columns if c != "_id"]
    aggs = [F.max_by(F.struct(*payload), F.struct("fetched_at", "request_url", F.struct(*payload).alias("row"))).alias("r")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    return records.groupBy("_id").agg(*aggs).select("_id", "r.*", *(["copies"] if with_copies else []))


def standardize_unemployment(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("Nom_Districte").alias("district"),
        F.col("Nom_Barri").alias("neighborhood"),
        F.col("Seccio_Censal").alias("tract"),
        lenient_int("Any").alias("year"),
        lenient_int("Mes").alias("month"),
        lenient_int("Nombre").alias("count"),
        F.col("Demanda_ocupacio").alias("demand_type"),
        F.col("Sexe").alias("sex"),
    )


def format_unemployment(pages: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Latest version of every job-seeker record, recorded places only, with keys."""
    latest = latest_record_versions(unemployment_records(pages))
    recorded = filter_sentinels(latest, ["Nom_Districte", "Nom_Barri"], sentinel)
    return add_name_keys(standardize_unemployment(recorded))


def standardize_record_columns(records: DataFrame) -> DataFrame:
    """Record rows (with their response's request_url and fetched_at) in the
    record-table layout: names as delivered, year, month and count as int."""
    return records.select(
        "_id",
        "request_url",
        "fetched_at",
        F.col("Nom_Districte").alias("district"),
        F.col("Nom_Barri").alias("neighborhood"),
        F.col("Seccio_Censal").alias("tract"),
        lenient_int("Any").alias("year"),
        lenient_int("Mes").alias("month"),
        lenient_int("Nombre").alias("count"),
        F.col("Demanda_ocupacio").alias("demand_type"),
        F.col("Sexe").alias("sex"),
    )
