"""Vendor registry: sign-up validation and batches, product-list updates,
removals, lookups, search, exports and admin counts.

Registry changes never edit files in place: each batch returns a new snapshot
DataFrame that the job writes to a new folder, so re-running a batch is safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from stallwise.functions.text import norm_key, trim_ws

MIN_PASSWORD_LENGTH = 6
# Start of the text: something, '@', something, '.', one more character.
EMAIL_SHAPE = r"^[^@]+@[^@]+\.[^@]"
VENDOR_COLUMNS = ["vendor_id", "name", "email", "store_name", "store_type", "products",
                  "restock_time", "location", "created_at"]


def _blank(c: Column) -> Column:
    return c.isNull() | (trim_ws(c) == "")


def registration_error(df: DataFrame) -> Column:
    """First failing sign-up check, or null."""
    return (F.when(_blank(F.col("name")), "name_required")
            .when(_blank(F.col("email")), "email_required")
            .when(F.coalesce(F.col("password_length"), F.lit(0)) == 0, "password_required")
            .when(_blank(F.col("store_name")), "store_name_required")
            .when(_blank(F.col("store_type")), "store_type_required")
            .when(~F.col("email").rlike(EMAIL_SHAPE), "invalid_email")
            .when(F.col("password_length") < MIN_PASSWORD_LENGTH, "password_short"))


def validate_registrations(regs: DataFrame) -> DataFrame:
    return regs.select("seq", registration_error(regs).alias("error"))


def registration_outcomes(regs: DataFrame, taken_emails: DataFrame) -> DataFrame:
    """Outcome per sign-up: its validation error, email_taken or accepted.

    ``taken_emails`` has a column ``email`` (the registry's stored emails) and may have ``until``, the time from
    which that email is free again (null: never).
    An email is also taken when an accepted sign-up with a smaller seq used it;
    so among valid sign-ups for a free email the smallest seq is accepted and
    the rest are taken.
    """
    r = regs.withColumn("error", registration_error(regs)).withColumn("email_key", norm_key(F.col("email")))
    until = F.col("until") if "until" in taken_emails.columns else F.lit(None).cast("timestamp")
    stored = (taken_emails.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("email_key"))
              .agg(F.bool_or(until.isNull()).alias("_always"), F.max(until).alias("_until")))
    held = F.coalesce(F.col("_always") | (F.col("_until") > F.col("submitted_at")), F.col("_always").isNotNull())
    r = r.join(stored, "email_key", "left").withColumn("_stored", held).drop("_always", "_until")
    free_valid = r.filter(F.col("error").isNull() & ~F.col("_stored"))
    first = free_valid.groupBy("email_key").agg(F.min("seq").alias("_first_seq"))
    r = r.join(first, "email_key", "left")
    outcome = (F.when(F.col("error").isNotNull(), F.col("error"))
               .when(F.col("_stored"), "email_taken")
               .when(F.col("seq") == F.col("_first_seq"), "accepted")
               .otherwise("email_taken"))
    return r.withColumn("outcome", outcome).drop("_stored", "_first_seq")


def new_vendor_id_base(vendors: DataFrame) -> Column:
    """New ids continue after the registry's largest id (a scalar evaluated once)."""
    return vendors.agg(F.coalesce(F.max("vendor_id"), F.lit(0).cast("bigint"))).scalar()


def registration_batch(regs: DataFrame, vendors: DataFrame, taken_emails: DataFrame | None = None,
                       id_base: Column | None = None) -> DataFrame:
    """Outcomes with the normalised new vendor rows for accepted sign-ups.

    New ids are the registry's largest id plus seq: unique, unused and the same
    on every run.  ``taken_emails`` defaults to the registry's emails.
    """
    taken = taken_emails if taken_emails is not None else vendors.select("email")
    out = registration_outcomes(regs, taken)
    base = id_base if id_base is not None else new_vendor_id_base(vendors)
    acc = F.col("outcome") == "accepted"

    def keep(c: Column) -> Column:
        return F.when(acc, c)

    return out.select(
        "seq", "outcome", keep(base + F.col("seq")).alias("vendor_id"),
        keep(trim_ws(F.col("name"))).alias("name"), keep(F.col("email_key")).alias("email"),
        keep(trim_ws(F.col("store_name"))).alias("store_name"), keep(F.col("store_type")).alias("store_type"),
        keep(F.coalesce(F.col("products"), F.array().cast("array<string>"))).alias("products"),
        keep(F.coalesce(F.col("restock_time"), F.lit(""))).alias("restock_time"),
        keep(F.col("location")).alias("location"),
        keep(F.col("submitted_at")).alias("created_at"),
        "submitted_at")


def registry_after_signups(vendors: DataFrame, batch: DataFrame) -> DataFrame:
    """Old vendors plus accepted sign-ups (no password column exists anywhere)."""
    new = batch.filter(F.col("outcome") == "accepted").select(*VENDOR_COLUMNS)
    return vendors.select(*VENDOR_COLUMNS).unionByName(new)


def account_lookup(regs: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each sign-up whose normalised email belongs to a stored vendor."""
    keyed = regs.select("seq", norm_key(F.col("email")).alias("email_key")).filter(F.col("email_key") != "")
    stored = vendors.select("vendor_id", F.col("email").alias("email_key"), "store_name", "store_type")
    return keyed.join(stored, "email_key").select("seq", "email_key", "vendor_id", "store_name", "store_type")


def lookup_vendors(vendors: DataFrame, ids: DataFrame | None = None, emails: DataFrame | None = None) -> DataFrame:
    """Vendors named by id (column ``vendor_id``) or by email (column ``email``, normalised first)."""
    out = vendors
    if ids is not None:
        out = out.join(ids.select("vendor_id").distinct(), "vendor_id", "left_semi")
    if emails is not None:
        keys = emails.select(norm_key(F.col("email")).alias("email")).distinct()
        out = out.join(keys, "email", "left_semi")
    return out


def public_vendor_view(vendors: DataFrame) -> DataFrame:
    """The nine public fields with defaults: id as text, empty text and lists for missing values."""
    return vendors.select(
        F.col("vendor_id").cast("string").alias("id"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("name", "email", "store_name")],
        F.coalesce(F.col("store_type"), F.lit("mixed")).alias("store_type"),
        F.coalesce(F.col("products"), F.array().cast("array<string>")).alias("products"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("restock_time", "location")],
        "created_at")


def merge_product_updates(vendors: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace each updated vendor's product list with its last update (largest seq)."""
    last = updates.groupBy("vendor_id").agg(F.max_by("products", "seq").alias("_new"),
                                            F.max("seq").alias("last_seq"))
    m = vendors.join(last, "vendor_id", "left")
    updated = F.col("last_seq").isNotNull()
    return m.select(*[c for c in VENDOR_COLUMNS if c != "products"],
                    F.when(updated, F.coalesce(F.col("_new"), F.array().cast("array<string>")))
                    .otherwise(F.col("products")).alias("products"),
                    updated.alias("updated"), "last_seq")


def removal_report(vendors: DataFrame, removals: DataFrame) -> DataFrame:
    """One row per requested id: found, request count, first request time."""
    req = removals.groupBy("vendor_id").agg(F.count(F.lit(1)).alias("requests"),
                                            F.min("requested_at").alias("first_requested_at"))
    known = vendors.select("vendor_id", F.lit(True).alias("_found"))
    return (req.join(known, "vendor_id", "left")
            .select("vendor_id", F.coalesce("_found", F.lit(False)).alias("found"), "requests",
                    "first_requested_at"))


def registry_after_removals(vendors: DataFrame, removals: DataFrame) -> DataFrame:
    return vendors.join(removals.select("vendor_id").distinct(), "vendor_id", "left_anti")


def replayed_signups(vendors: DataFrame, regs: DataFrame, removals: DataFrame) -> DataFrame:
    """The outcome of every sign-up if a stored vendor holds its email only until its first removal request."""
    leaving = removals.groupBy("vendor_id").agg(F.min("requested_at").alias("until"))
    emails = vendors.select("vendor_id", "email").join(leaving, "vendor_id", "left").select("email", "until")
    return registration_batch(regs, vendors, taken_emails=emails)


def replay_changes(vendors: DataFrame, regs: DataFrame, updates: DataFrame, removals: DataFrame) -> DataFrame:
    """The registry after all sign-ups, product-list updates and removals.

    A stored vendor holds its email until its first removal request; sign-ups after that may take it. Updates and
    removals change stored vendors only. ``origin`` tells stored vendors from sign-ups, ``source_id`` is the vendor id
    or the sign-up's seq.
    """
    signups = replayed_signups(vendors, regs, removals).filter(F.col("outcome") == "accepted")
    stored = merge_product_updates(registry_after_removals(vendors, removals), updates)
    columns = ["vendor_id", "name", "email", "store_name", "store_type", "products", "created_at"]
    return (stored.select(F.lit("stored").alias("origin"), F.col("vendor_id").alias("source_id"), *columns)
            .unionByName(signups.select(F.lit("signup").alias("origin"), F.col("seq").alias("source_id"), *columns)))


def unknown_vendor_changes(vendors: DataFrame, updates: DataFrame, removals: DataFrame) -> DataFrame:
    """(change, vendor_id, requests): updates and removals that name no stored vendor, and so change nothing."""
    named = updates.select(F.lit("update").alias("change"), "vendor_id").unionByName(
        removals.select(F.lit("removal").alias("change"), "vendor_id"))
    return (named.groupBy("change", "vendor_id").agg(F.count(F.lit(1)).alias("requests"))
            .join(vendors.select("vendor_id"), "vendor_id", "left_anti").select("change", "vendor_id", "requests"))


def basket_overlap(vendors: DataFrame) -> DataFrame:
    """How often two products stand in one vendor's list, against how often chance would put them there.

    Pairs are formed inside each list and summed before the shuffle, so a popular product gathers counts, not vendors.
    """
    names = F.filter(F.transform("products", norm_key), lambda p: p != "")
    lists = vendors.select(F.array_distinct(names).alias("items")).filter(F.size("items") > 0)
    listed = lists.select(F.explode("items").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("vendors"))
    both = (lists.select("items", F.explode("items").alias("product_a"))
            .select("product_a", F.explode(F.filter("items", lambda p: p > F.col("product_a"))).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("vendors_both")))
    total = lists.agg(F.count(F.lit(1))).scalar()
    share = lambda of: F.col("vendors_both") / F.col(of)
    return (both.join(listed.toDF("product_a", "vendors_a"), "product_a")
            .join(listed.toDF("product_b", "vendors_b"), "product_b")
            .select("product_a", "product_b", "vendors_a", "vendors_b", "vendors_both",
                    share("vendors_a").alias("share_of_a"), share("vendors_b").alias("share_of_b"),
                    (F.col("vendors_both") * total / (F.col("vendors_a") * F.col("vendors_b"))).alias("lift")))


def search_vendors(vendors: DataFrame, pattern: str | None, store_type: str | None) -> DataFrame:
    """Case-insensitive regex on name, email or store name, and exact store type; both optional."""
    out = vendors
    if pattern:
        rx = f"(?i){pattern}"
        out = out.filter(F.coalesce(F.col("name").rlike(rx), F.lit(False))
                         | F.coalesce(F.col("email").rlike(rx), F.lit(False))
                         | F.coalesce(F.col("store_name").rlike(rx), F.lit(False)))
    if store_type:
        out = out.filter(F.col("store_type") == store_type)
    return out


def _narrowed(rows: DataFrame, unit: str, skip: int, limit: int) -> tuple[DataFrame, int, int]:
    """Only the days (or other ``unit``) that hold the places from ``skip`` on, what to skip in them, and all rows' number."""
    begins = F.date_trunc(unit, F.col("created_at"))
    counts = rows.groupBy(begins.alias("begins")).count().orderBy(F.col("begins").desc_nulls_last()).collect()
    before, chosen, left = 0, [], skip
    for begin, n in counts:
        if before < skip + limit and before + n > skip:
            left = left if chosen else skip - before
            chosen.append(begin)
        before += n
    times = [t for t in chosen if t is not None]
    wanted = begins.between(min(times), max(times)) if times else F.lit(False)
    return rows.filter(F.when(begins.isNull(), F.lit(None in chosen)).otherwise(wanted)), left, before


def page_of(matches: DataFrame, page: int, limit: int) -> DataFrame:
    """One page, newest first, with the total match count and page count on every row.

    Matches are counted by day, and those of the page's days by minute; only the minutes on the page are sorted. A deep
    page therefore costs as much as the first.
    """
    skip = (page - 1) * limit
    rows, skip, total = _narrowed(matches, "day", skip, limit)
    rows, skip, _ = _narrowed(rows, "minute", skip, limit)
    order = [F.col("created_at").desc_nulls_last(), F.col("vendor_id").asc()]
    return rows.orderBy(*order).offset(skip).limit(limit).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("page_pos"), "vendor_id", "name", "store_name",
        F.lit(total).cast("bigint").alias("total"), F.lit(-(-total // limit)).cast("bigint").alias("pages"))


def vendors_by_store_type(vendors: DataFrame) -> DataFrame:
    return vendors.groupBy("store_type").agg(F.count(F.lit(1)).alias("vendors"))


def registry_stats(vendors: DataFrame, valid_plans: DataFrame, catalog: DataFrame,
                   as_of: dt.datetime) -> DataFrame:
    """Totals as one row, each a scalar subquery over its own table."""
    since = F.lit(as_of) - F.expr("INTERVAL 7 DAYS")
    spark = vendors.sparkSession
    return spark.range(1).select(
        vendors.agg(F.count(F.lit(1))).scalar().alias("total_vendors"),
        valid_plans.agg(F.count(F.lit(1))).scalar().alias("total_plans"),
        catalog.agg(F.count(F.lit(1))).scalar().alias("catalog_products"),
        vendors.agg(F.count_if(F.col("created_at") >= since)).scalar().alias("recent_registrations"))
