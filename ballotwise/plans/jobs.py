"""End-to-end jobs over one folder of campaign tables.

:class:`CampaignJob` builds the shared intermediate plans of a run once:
typed results, candidate dimensions, usable filing rows and the fuzzy
name map. The name map is written as a stage table and read back, so
the similarity join runs once per job however many plans use it, and a
lost executor re-reads it instead of recomputing it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.config import (
    CAND,
    DEFAULT_AS_OF,
    FEATURE_END,
    FEATURE_START,
    SCENARIO_START,
    SERVED_GRID,
)
from ballotwise.operators import cleaning, contributions, features, linkage, scenarios
from ballotwise.session import ship_package
from ballotwise.sources.stages import new_run_dir, write_and_reload, write_stage
from ballotwise.sources.tables import CampaignTables


LINKED_COLUMNS = (*CAND, "transaction_id", "transaction_date", "transaction_amount", "donor_entity_type")


class CampaignJob:
    """Shared plans for one run over the tables in ``data_dir``, or over ``tables`` from elsewhere."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str = "campaign", tables: CampaignTables | None = None):
        ship_package(spark)
        self.spark = spark
        self.tables = tables or CampaignTables(spark, data_dir)
        self.job = job

    @cached_property
    def run_dir(self) -> str:
        """Stage folder of this run (created on first use)."""
        return new_run_dir(self.spark, self.job)

    def stage_path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    # Raw tables -------------------------------------------------------

    @cached_property
    def raw_contributions(self) -> DataFrame:
        return self.tables.contributions()

    @cached_property
    def raw_results(self) -> DataFrame:
        return self.tables.results()

    @cached_property
    def calendar(self) -> DataFrame:
        return self.tables.calendar()

    # Results side -----------------------------------------------------

    @cached_property
    def statewide(self) -> DataFrame:
        """Typed statewide rows (repeats kept)."""
        return cleaning.typed_results(self.raw_results)

    @cached_property
    def candidate_rows(self) -> DataFrame:
        """Distinct statewide candidate rows over all eight columns."""
        return cleaning.candidate_table(self.raw_results)

    @cached_property
    def cand_keys(self) -> DataFrame:
        return cleaning.candidate_keys(self.raw_results)

    @cached_property
    def cand_attrs(self) -> DataFrame:
        return cleaning.candidate_attributes(self.raw_results)

    # Contribution side ------------------------------------------------

    @cached_property
    def filings(self) -> DataFrame:
        """Every filing row with parsed dates, ballot-order recipient and election."""
        return contributions.with_elections(self.raw_contributions, self.calendar)

    @cached_property
    def money(self) -> DataFrame:
        """Usable filing rows: parsed transaction date and a known election."""
        return self.filings.filter(
            F.col("transaction_date").isNotNull() & F.col("election_date").isNotNull()
        ).select(
            "transaction_id",
            "loaded_at",
            "recipient_name",
            "election_date",
            "transaction_date",
            "transaction_amount",
            "donor_entity_type",
            "donor_name",
            "donor_zip",
        )

    @cached_property
    def name_map(self) -> DataFrame:
        """Recipient to ballot name, written once per run and read back."""
        matched = linkage.match_names(
            linkage.recipient_names(self.raw_contributions), linkage.ballot_names(self.raw_results)
        )
        return write_and_reload(matched, self.stage_path("name_map"))

    # Features and scenarios -------------------------------------------

    def features(
        self,
        start: _dt.date = FEATURE_START,
        end: _dt.date = FEATURE_END,
        scopes: DataFrame | None = None,
        width: int = 1,
    ) -> DataFrame:
        """The 20-column candidate feature table over (start, end)."""
        return features.candidate_features(
            self.cand_attrs, self.money, self.name_map, start, end, scopes, width
        )

    def scenario_features(self, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
        """Features over the scenario window (2017-01-01, as_of)."""
        return self.features(SCENARIO_START, as_of)

    def precompute(
        self,
        scorer: scenarios.Scorer | None = None,
        as_of: _dt.date = DEFAULT_AS_OF,
        grid=SERVED_GRID,
        write: bool = True,
    ) -> tuple[DataFrame, DataFrame]:
        """Scenario and leader tables for one as-of date, written as stage tables."""
        scorer = scorer or scenarios.formula_scorer()
        scen, leaders = scenarios.precompute(self.scenario_features(as_of), scorer, grid)
        if write:
            scen = write_and_reload(scen, self.stage_path("scenarios"))
            leaders = write_and_reload(leaders, self.stage_path("leaders"))
        return scen, leaders

    # Jobs -----------------------------------------------------------------

    def linked(self, columns: Sequence[str] = LINKED_COLUMNS) -> DataFrame:
        """Money attached to ballot candidates, written partitioned by election date.

        Unfunded candidates get one zero row; the table is read back so
        later steps start from the written files.
        """
        resolved = linkage.resolve_names(self.money, self.name_map)
        linked = linkage.link_contributions(resolved, self.cand_keys).select(*columns)
        path = self.stage_path("linked")
        write_stage(linked, path, partition_by="election_date")
        return self.spark.read.schema(linked.schema).parquet(path).select(*columns)

    def clean_and_link(self) -> dict[str, DataFrame]:
        """Raw tables to candidate, race and linked contribution tables.

        Writes ``candidates``, ``races`` and ``linked`` (partitioned by
        election date) and returns them read back.
        """
        cands = write_and_reload(self.candidate_rows, self.stage_path("candidates"))
        races = write_and_reload(cleaning.race_table(self.raw_results), self.stage_path("races"))
        return {"candidates": cands, "races": races, "linked": self.linked()}
