"""Registry jobs: sign-ups, product-list updates, removals, lookups, search and admin counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F
from stallwise.operators import registry
from stallwise.plans.budget_jobs import validated_plans
from stallwise.plans.inputs import Inputs

STATS_AS_OF = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
SEARCH_PATTERN, SEARCH_STORE_TYPE, SEARCH_PAGE, SEARCH_LIMIT = "^ko|mart", "provision", 2, 5


def registration_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """First failing check of every sign-up, or none."""
    return registry.validate_registrations(Inputs(spark, data_dir).table("registrations"))


def _batch(i: Inputs) -> DataFrame:
    return registry.registration_batch(i.table("registrations"), i.vendors)


def vendor_registration_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every sign-up and the normalised rows of accepted vendors."""
    return _batch(Inputs(spark, data_dir)).drop("location", "submitted_at")


def registration_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The existing account each sign-up's normalised email belongs to."""
    i = Inputs(spark, data_dir)
    return registry.account_lookup(i.table("registrations"), i.vendors)


def vendor_product_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry product lists after applying the last update per vendor."""
    i = Inputs(spark, data_dir)
    merged = registry.merge_product_updates(i.vendors, i.table("product_updates"))
    return merged.select("vendor_id", "products", "updated", "last_seq")


def vendor_removal_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested removals: found or not, request count and first request time."""
    i = Inputs(spark, data_dir)
    return registry.removal_report(i.vendors, i.table("vendor_removals"))


def vendor_search_page(spark: SparkSession, data_dir: str, pattern: str = SEARCH_PATTERN,
                       store_type: str = SEARCH_STORE_TYPE, page: int = SEARCH_PAGE,
                       limit: int = SEARCH_LIMIT) -> DataFrame:
    """One page of an admin vendor search, with total and page count."""
    matches = registry.search_vendors(Inputs(spark, data_dir).vendors, pattern, store_type)
    return registry.page_of(matches, page, limit)


def vendors_by_store_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vendors per stored store type."""
    return registry.vendors_by_store_type(Inputs(spark, data_dir).vendors)


def registry_stats(spark: SparkSession, data_dir: str, as_of: dt.datetime = STATS_AS_OF) -> DataFrame:
    """Admin totals: vendors, valid plans, catalog size, registrations in the last seven days."""
    i = Inputs(spark, data_dir)
    valid = validated_plans(i).filter(F.col("error").isNull())
    return registry.registry_stats(i.vendors, valid, i.dims.catalog, as_of)


# DuckDB cross-checks of the registry jobs, over views named after the tables.

VENDORS_BY_STORE_TYPE_SQL = """
SELECT store_type, count(*) AS vendors
FROM vendor_accounts
GROUP BY store_type
"""

REMOVAL_REPORT_SQL = """
SELECT r.vendor_id, v.vendor_id IS NOT NULL AS found, r.requests, r.first_requested_at
FROM (SELECT vendor_id, count(*) AS requests, min(requested_at) AS first_requested_at
      FROM vendor_removals GROUP BY vendor_id) r
LEFT JOIN (SELECT DISTINCT vendor_id FROM vendor_accounts) v ON v.vendor_id = r.vendor_id
"""

ACCOUNT_LOOKUP_SQL = """
SELECT r.seq, r.email_key, v.vendor_id, v.store_name, v.store_type
FROM (SELECT seq, regexp_replace(lower(email), '^\\s+|\\s+$', '', 'g') AS email_key FROM registrations) r
JOIN vendor_accounts v ON v.email = r.email_key
WHERE r.email_key <> ''
"""

PRODUCT_MERGE_SQL = """
WITH ranked AS (
  SELECT vendor_id, products, seq,
         row_number() OVER (PARTITION BY vendor_id ORDER BY seq DESC) AS rn
  FROM product_updates)
SELECT v.vendor_id,
       CASE WHEN l.seq IS NULL THEN v.products ELSE coalesce(l.products, CAST([] AS VARCHAR[])) END AS products,
       l.seq IS NOT NULL AS updated,
       l.seq AS last_seq
FROM vendor_accounts v
LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) l ON l.vendor_id = v.vendor_id
"""

_SIGNUP_ERROR_CASE = """
  CASE
    WHEN name IS NULL OR regexp_replace(name, '^\\s+|\\s+$', '', 'g') = '' THEN 'name_required'
    WHEN email IS NULL OR regexp_replace(email, '^\\s+|\\s+$', '', 'g') = '' THEN 'email_required'
    WHEN coalesce(password_length, 0) = 0 THEN 'password_required'
    WHEN store_name IS NULL OR regexp_replace(store_name, '^\\s+|\\s+$', '', 'g') = '' THEN 'store_name_required'
    WHEN store_type IS NULL OR regexp_replace(store_type, '^\\s+|\\s+$', '', 'g') = '' THEN 'store_type_required'
    WHEN NOT regexp_matches(email, '^[^@]+@[^@]+\\.[^@]') THEN 'invalid_email'
    WHEN password_length < 6 THEN 'password_short'
  END"""

SIGNUP_ERRORS_SQL = f"SELECT seq, {_SIGNUP_ERROR_CASE} AS error FROM registrations"

_SIGNUP_OUTCOMES = f"""
WITH r AS (SELECT *, regexp_replace(lower(email), '^\\s+|\\s+$', '', 'g') AS email_key,
                  {_SIGNUP_ERROR_CASE} AS error
           FROM registrations),
s AS (SELECT DISTINCT email FROM vendor_accounts WHERE email IS NOT NULL),
j AS (SELECT r.*, s.email IS NOT NULL AS stored FROM r LEFT JOIN s ON s.email = r.email_key),
f AS (SELECT email_key, min(seq) AS first_seq FROM j WHERE error IS NULL AND NOT stored GROUP BY email_key),
o AS (SELECT j.*, CASE WHEN j.error IS NOT NULL THEN j.error WHEN j.stored THEN 'email_taken'
                       WHEN j.seq = f.first_seq THEN 'accepted' ELSE 'email_taken' END AS outcome
      FROM j LEFT JOIN f ON f.email_key = j.email_key)"""

SIGNUP_BATCH_SQL = f"""{_SIGNUP_OUTCOMES}
SELECT seq, outcome,
  CASE WHEN outcome = 'accepted' THEN (SELECT max(vendor_id) FROM vendor_accounts) + seq END AS vendor_id,
  CASE WHEN outcome = 'accepted' THEN regexp_replace(name, '^\\s+|\\s+$', '', 'g') END AS name,
  CASE WHEN outcome = 'accepted' THEN email_key END AS email,
  CASE WHEN outcome = 'accepted' THEN regexp_replace(store_name, '^\\s+|\\s+$', '', 'g') END AS store_name,
  CASE WHEN outcome = 'accepted' THEN store_type END AS store_type,
  CASE WHEN outcome = 'accepted' THEN coalesce(products, CAST([] AS VARCHAR[])) END AS products,
  CASE WHEN outcome = 'accepted' THEN coalesce(restock_time, '') END AS restock_time,
  CASE WHEN outcome = 'accepted' THEN submitted_at END AS created_at
FROM o
"""

SIGNUP_DAILY_SQL = f"""{_SIGNUP_OUTCOMES}
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, outcome, count(*) AS signups
FROM o GROUP BY 1, 2
"""


def registry_change_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor registry brought up to date from all sign-ups, product-list updates and removals."""
    i = Inputs(spark, data_dir)
    return registry.replay_changes(i.vendors, i.table("registrations"), i.table("product_updates"),
                                   i.table("vendor_removals"))


def vendor_basket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that vendors list together, to suggest what to stock beside what."""
    return registry.basket_overlap(Inputs(spark, data_dir).vendors)


BASKET_OVERLAP_SQL = r"""
WITH listed AS (
  SELECT DISTINCT vendor_id, regexp_replace(lower(p), '^\s+|\s+$', '', 'g') AS product
  FROM (SELECT vendor_id, unnest(products) AS p FROM vendor_accounts)
  WHERE regexp_replace(p, '^\s+|\s+$', '', 'g') <> ''),
n AS (SELECT product, count(*) AS vendors FROM listed GROUP BY product),
pairs AS (
  SELECT a.product AS product_a, b.product AS product_b, count(*) AS vendors_both
  FROM listed a JOIN listed b ON a.vendor_id = b.vendor_id AND a.product < b.product GROUP BY ALL)
SELECT product_a, product_b, a.vendors AS vendors_a, b.vendors AS vendors_b, vendors_both,
       vendors_both / a.vendors AS share_of_a, vendors_both / b.vendors AS share_of_b,
       vendors_both * (SELECT count(DISTINCT vendor_id) FROM listed) / (a.vendors * b.vendors) AS lift
FROM pairs JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""
