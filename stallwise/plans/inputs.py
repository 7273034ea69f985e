"""Shared, lazily built inputs of the jobs for one data folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from stallwise.operators.survey import clean_respondents, recode_respondents, scrub_strings, vendor_survey_profiles
from stallwise.sources.dimensions import Dimensions, load_dimensions
from stallwise.sources.tables import read_table


class Inputs:
    """Tables of one folder and the cleaned views most jobs start from."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def dims(self) -> Dimensions:
        return load_dimensions(self.spark, self.data_dir)

    @cached_property
    def catalog_entries(self) -> Column:
        return self.dims.catalog_entries()

    @cached_property
    def profile_entries(self) -> Column:
        return self.dims.profile_entries()

    @cached_property
    def kept(self) -> DataFrame:
        """Kept student responses (cleaned, de-duplicated, complete)."""
        return clean_respondents(self.table("respondents"))

    def checkpoint_kept(self) -> "Inputs":
        """Materialise the kept responses once (reliable checkpoint) for jobs that reuse them many times."""
        self.kept = self.kept.checkpoint()
        return self

    def recodes(self, carry: list[str] | None = None) -> DataFrame:
        return recode_respondents(self.kept, carry)

    @cached_property
    def vendor_profiles(self) -> DataFrame:
        return vendor_survey_profiles(self.table("vendor_survey"))

    @cached_property
    def vendor_survey_scrubbed(self) -> DataFrame:
        return scrub_strings(self.table("vendor_survey"))

    @cached_property
    def vendors(self) -> DataFrame:
        return self.table("vendor_accounts")
