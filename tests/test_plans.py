"""Physical plans: native expressions only, pushed-down filters, broadcast
crosswalks, and the invariants of the flagship pipeline."""

import pytest
from pyspark.sql import functions as F

from placeweave.operators import reconcile as rc
from placeweave.plans import indicators, publish
from placeweave.plans.context import Inputs


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf_small):
    inp = Inputs(spark, sf_small)
    plan = executed_plan(inp.listings_with_unemployment())
    assert "EvalPython" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan and "NestedLoop" not in plan
    scan = inp.formatted_listings()._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(municipality,Rocafosca)" in scan and "IsNotNull(district)" in scan


def test_totals_preserve_grand_total_and_unique_joins_keep_rows(spark, sf_small):
    inp = Inputs(spark, sf_small)
    ur = inp.unemployment_reconciled()
    totals = inp.unemployment_totals()
    assert ur.agg(F.sum("count")).first()[0] == totals.agg(F.sum("annual_unemployment")).first()[0]
    income = inp.formatted_income()
    official = inp.official.dropDuplicates(rc.KEYS)
    assert rc.reconcile(income, official).count() == income.count()


def test_income_never_multiplies_rows(spark, sf_small):
    base = publish.unemployment_totals(spark, sf_small).count()
    assert indicators.unemployment_with_income(spark, sf_small).count() == base
    years = indicators.income_by_neighbourhood_year(spark, sf_small).select("year").distinct().collect()
    some_year = sorted(r.year for r in years if r.year is not None)[0]
    fixed = indicators.unemployment_with_income(spark, sf_small, year=some_year)
    assert fixed.count() == base
    assert {r.income_year for r in fixed.collect()} <= {some_year, None}
    listings = publish.listings_with_unemployment(spark, sf_small).count()
    assert indicators.listings_with_indicators(spark, sf_small).count() == listings


def test_unique_key_check(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    with pytest.raises(rc.RepeatedKeys):
        rc.reconcile(inp.formatted_listings(), inp.portal, require_unique=True)


def test_preview_is_the_first_published_rows(spark, sf_small):
    order = ["source_file", "propertyCode", "fetched_at"]
    first = sorted(tuple(r) for r in publish.listings_with_unemployment(spark, sf_small).select(*order).collect())[:5]
    assert [tuple(r[c] for c in order) for r in publish.preview_rows(spark, sf_small).collect()] == first


def test_lookup_copies_are_counted(spark, odd_dir):
    got = {r.lookup: (r.rows, r.distinct_keys, r.repeated_keys) for r in publish.format_lookups(spark, odd_dir).collect()}
    for name in got:
        keys = [(r.district_n, r.neighborhood_n) for r in spark.read.parquet(f"{odd_dir}/{name}_lookup.parquet").collect()]
        assert got[name] == (len(keys), len(set(keys)), sum(keys.count(k) > 1 for k in set(keys)))
    assert set(got) == {"official", "portal"}
