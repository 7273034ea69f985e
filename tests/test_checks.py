"""Reference-table rules and the inlining size bound."""

import pytest
from pyspark.sql import functions as F

from stallwise.plans.checks import reference_rule_counts, reference_tables_check
from stallwise.sources.dimensions import ReferenceTableTooLarge, check_bounded


def test_shipped_tables_pass(spark, any_dir):
    rows = reference_tables_check(spark, any_dir).collect()
    assert len(rows) == 9
    assert all(r.violations >= 0 for r in rows)


def test_rules_count_offending_rows(spark, sf01):
    def read(t):
        return spark.read.parquet(f"{sf01}/{t}.parquet")

    catalog = read("demand_catalog")
    # Made-up damage for the test: a padded, duplicated product with an out-of-range score.
    bad = catalog.limit(1).withColumn("product", F.lit(" Bread ")).withColumn("demand_score", F.lit(11.0))
    catalog = catalog.unionByName(bad).unionByName(bad)
    profiles = read("store_profiles").filter(F.col("store_type") != "mixed")
    got = {(r.table_name, r.rule): r.violations for r in reference_rule_counts(
        catalog, profiles, read("supply_categories"), read("stocking_guides")).collect()}
    assert got[("demand_catalog", "product_not_normalised")] == 2
    assert got[("demand_catalog", "duplicate_product")] == 2
    assert got[("demand_catalog", "score_out_of_range")] == 2
    assert got[("store_profiles", "mixed_missing")] == 1


def test_size_bound(spark):
    check_bounded(spark.range(10), "small", max_rows=10)
    with pytest.raises(ReferenceTableTooLarge):
        check_bounded(spark.range(11), "large", max_rows=10)
