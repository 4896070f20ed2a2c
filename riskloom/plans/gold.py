"""Silver and gold tables built straight from a folder of raw source tables.

``Tables`` assembles each layer lazily and hands out the same DataFrame
object on every request, so a job that uses, say, the silver ledger twice
lets Spark reuse one exchange instead of planning the cleaning twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import clean, features
from riskloom.sources import store
from riskloom.sources.tables import read_table, table_path


class Tables:
    """Lazily built layers over the raw tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, mob: int = 6, dpd: int = 30,
                 materialize: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.mob = mob
        self.dpd = dpd
        self.materialize = materialize

    def _stored(self, name: str, tables: list[str], build, partition: str | None = None) -> DataFrame:
        """A layer stored once per version of its source files (see ``store.materialized``)."""
        if not self.materialize:
            return build()
        return store.materialized(self.spark, f"{name}_m{self.mob}_d{self.dpd}",
                                  [table_path(self.data_dir, t) for t in tables], build, partition)

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def ledger(self) -> DataFrame:
        """Silver ledger, stored once per version of the raw ledger."""
        return self._stored("silver_ledger", ["loan_ledger"],
                            lambda: clean.clean_ledger(self.raw("loan_ledger")), "snapshot_date")

    @cached_property
    def attributes(self) -> DataFrame:
        return clean.clean_attributes(self.raw("customer_attributes"))

    @cached_property
    def financials(self) -> DataFrame:
        """Silver financials: repaired numbers and category indicators."""
        return clean.silver_financials(self.raw("customer_financials"))

    @cached_property
    def clickstream(self) -> DataFrame:
        return clean.clean_clickstream(self.raw("clickstream"))

    @cached_property
    def financial_features(self) -> DataFrame:
        return features.financial_features(self.financials)

    @cached_property
    def labels(self) -> DataFrame:
        return features.label_store(self.ledger, self.dpd, self.mob)

    @cached_property
    def anchors(self) -> DataFrame:
        return features.anchor_dates(self.ledger)

    @cached_property
    def early_clicks(self) -> DataFrame:
        """Silver clickstream up to each borrower's first loan."""
        return clean.clean_clickstream(features.clicks_before_loans(self.raw("clickstream"), self.anchors))

    @cached_property
    def click_means(self) -> DataFrame:
        return features.pre_loan_click_means(self.early_clicks, self.anchors)

    @cached_property
    def feature_store(self) -> DataFrame:
        return features.feature_store(self.attributes, self.financial_features, self.click_means)

    @cached_property
    def training(self) -> DataFrame:
        """Training table, stored once per version of the four sources."""
        return self._stored("training_table",
                            ["loan_ledger", "customer_attributes", "customer_financials", "clickstream"],
                            lambda: features.training_table(self.feature_store, self.labels, self.mob))

    @cached_property
    def scores(self) -> DataFrame:
        """Distinct stored model scores (rows written twice count once)."""
        return self.raw("model_scores").dropDuplicates(
            ["Customer_ID", "snapshot_date", "model_name", "data_type"])
