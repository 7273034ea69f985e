"""Jobs that persist their results: cleaned surveys, CSV reports, snapshots and tables.

Each writer takes the input folder and an output folder; the output folder
holds one sub-folder per result.  Scoring writers first check the reference
tables and stop when a rule is broken.
"""

from __future__ import annotations

from pyspark.sql import SparkSession, functions as F

from stallwise.operators import registry, stock
from stallwise.operators.survey import clean_respondents, vendor_survey_profiles
from stallwise.plans import budget_jobs, registry_jobs, survey_jobs, vendor_jobs
from stallwise.plans.budget_outputs import save_plans
from stallwise.plans.checks import require_valid_reference_tables
from stallwise.plans.inputs import Inputs
from stallwise.plans import reports
from stallwise.sources.snapshots import publish_snapshot
from stallwise.sources.survey_csv import read_student_csv, read_vendor_csv
from stallwise.sources.writers import write_csv, write_json, write_table


def write_clean_survey(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Cleaned student survey (no email), its audit counts, and the derived-column export."""
    kept = survey_jobs.respondents_ingest(spark, data_dir)
    write_table(kept, f"{out_dir}/respondents_clean")
    write_table(survey_jobs.cleaning_audit(spark, data_dir), f"{out_dir}/cleaning_audit")
    recodes = survey_jobs.respondent_recodes(spark, data_dir)
    write_csv(kept.join(recodes, "response_id").orderBy("response_id"), f"{out_dir}/respondents_export_csv",
              single_file=False)


def write_survey_reports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Demand scores, supply gaps and vendor profiles as CSV files with headers."""
    require_valid_reference_tables(spark, data_dir)
    write_csv(survey_jobs.product_demand_scores(spark, data_dir).orderBy("rank"), f"{out_dir}/demand_scores_csv")
    write_csv(survey_jobs.supply_gap_report(spark, data_dir).orderBy(F.col("gap").desc(), "ord"),
              f"{out_dir}/gap_analysis_csv")
    write_csv(survey_jobs.vendor_survey_profiles(spark, data_dir).orderBy("response_id"),
              f"{out_dir}/vendor_profiles_csv", single_file=False)


def write_survey_files(spark: SparkSession, student_csv: str, vendor_csv: str, out_dir: str,
                       encoding: str = "ISO-8859-1") -> None:
    """Cleaned student answers (no email) and vendor profiles of surveys delivered as CSV files."""
    write_table(clean_respondents(read_student_csv(spark, student_csv, encoding)), f"{out_dir}/respondents_clean")
    write_csv(vendor_survey_profiles(read_vendor_csv(spark, vendor_csv, encoding)).orderBy("response_id"),
              f"{out_dir}/vendor_profiles_csv", single_file=False)


def write_supply_calibration(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """A new version of the supply categories, calibrated from the surveyed vendors; see ``supply_gap_report``."""
    require_valid_reference_tables(spark, data_dir)
    publish_snapshot(survey_jobs.calibrated_supply_table(spark, data_dir), f"{out_dir}/supply_categories")


def write_stock_tables(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Quarantined rows, clean rows and the current stock table."""
    i = Inputs(spark, data_dir)
    counts = i.table("stock_counts")
    write_table(stock.quarantine(counts, i.vendors), f"{out_dir}/stock_quarantine")
    write_table(stock.clean_counts(counts, i.vendors), f"{out_dir}/stock_counts_clean")
    write_table(vendor_jobs.latest_stock_levels(spark, data_dir), f"{out_dir}/current_stock")


def write_budget_plans(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append every new valid plan to the plans table and every new reject to the rejects table.

    Keys already stored are skipped, so a re-run after a stop appends nothing twice.
    """
    require_valid_reference_tables(spark, data_dir)
    i = Inputs(spark, data_dir)
    save_plans(budget_jobs.validated_plans(i), i.catalog_entries, i.profile_entries,
               f"{out_dir}/plans", f"{out_dir}/plan_rejects")


def write_exports(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The vendor and plan exports as CSV files with header rows; the files of each follow one another in order."""
    write_csv(registry_jobs.vendor_export(spark, data_dir), f"{out_dir}/vendor_export_csv", single_file=False)
    write_csv(budget_jobs.plan_export(spark, data_dir), f"{out_dir}/plan_export_csv", single_file=False)


def write_registry_snapshots(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """New registry snapshots after sign-ups, product-list updates and removals (each its own folder)."""
    i = Inputs(spark, data_dir)
    vendors = i.vendors
    batch = registry.registration_batch(i.table("registrations"), vendors)
    write_table(registry.registry_after_signups(vendors, batch), f"{out_dir}/registry_after_signups")
    merged = registry.merge_product_updates(vendors, i.table("product_updates"))
    write_table(merged.select(*registry.VENDOR_COLUMNS), f"{out_dir}/registry_after_updates")
    write_table(registry.registry_after_removals(vendors, i.table("vendor_removals")),
                f"{out_dir}/registry_after_removals")


def write_registry_replay(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The registry after all changes as a new version, the rejected sign-ups, and changes to unknown vendors."""
    i = Inputs(spark, data_dir)
    changes = [i.table(t) for t in ("registrations", "product_updates", "vendor_removals")]
    publish_snapshot(registry.replay_changes(i.vendors, *changes), f"{out_dir}/registry")
    signups = registry.replayed_signups(i.vendors, changes[0], changes[2])
    write_table(signups.filter(F.col("outcome") != "accepted").select("seq", "outcome"),
                f"{out_dir}/rejected_signups")
    write_table(registry.unknown_vendor_changes(i.vendors, *changes[1:]), f"{out_dir}/unknown_vendor_changes")


def write_report_documents(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """The survey summary, store-type advice and vendor dashboards as JSON documents."""
    require_valid_reference_tables(spark, data_dir)
    write_json(reports.survey_summary_report(spark, data_dir), f"{out_dir}/survey_summary_json")
    write_json(reports.store_type_report(spark, data_dir), f"{out_dir}/store_type_report_json")
    write_json(reports.vendor_dashboard_report(spark, data_dir), f"{out_dir}/vendor_dashboards_json")


WRITERS = {
    "clean_survey": write_clean_survey,
    "survey_reports": write_survey_reports,
    "supply_calibration": write_supply_calibration,
    "stock_tables": write_stock_tables,
    "budget_plans": write_budget_plans,
    "exports": write_exports,
    "registry_snapshots": write_registry_snapshots,
    "registry_replay": write_registry_replay,
    "report_documents": write_report_documents,
}


def write_all(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    for writer in WRITERS.values():
        writer(spark, data_dir, out_dir)
