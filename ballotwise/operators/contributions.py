"""Contribution-side cleaning: typed filings, imputed elections, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotwise.functions.dates import parse_date_text
from ballotwise.functions.names import ballot_order
from ballotwise.operators.elections import impute_election


def parse_transaction_dates(contributions: DataFrame) -> DataFrame:
    """Raw and parsed transaction date of every filing row."""
    return contributions.select(
        "transaction_id",
        "loaded_at",
        F.col("transaction_date").alias("transaction_date_text"),
        parse_date_text("transaction_date").alias("transaction_date"),
    )


def normalize_recipient_names(contributions: DataFrame) -> DataFrame:
    """Each distinct filed recipient name in ballot order, with its row count."""
    return contributions.groupBy("recipient_candidate_name").agg(F.count(F.lit(1)).alias("rows")).select(
        "recipient_candidate_name",
        ballot_order("recipient_candidate_name").alias("name_normalized"),
        "rows",
    )


def with_elections(contributions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filing rows with parsed dates, a ballot-order recipient and a known election.

    Adds ``transaction_date`` (parsed), ``election_parsed``,
    ``election_date`` (imputed from the cycle when missing), ``imputed``
    and ``recipient_name``. Nothing is dropped here.
    """
    typed = contributions.withColumnsRenamed({"transaction_date": "transaction_date_text"}).withColumns(
        {
            "transaction_date": parse_date_text("transaction_date_text"),
            "election_parsed": parse_date_text("election"),
            "recipient_name": ballot_order("recipient_candidate_name"),
        }
    )
    return impute_election(typed, calendar)


def quarantine_reason():
    """Why a filing row cannot be used, or null when it can."""
    return (
        F.when(F.col("transaction_date").isNull(), F.lit("unparseable transaction_date"))
        .when(F.col("election_date").isNull(), F.lit("no known election"))
    )


def ingest_contributions(contributions: DataFrame, calendar: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, usable filing rows and the quarantined rest, with a reason.

    A usable row has a parseable transaction date and a known election
    (parsed or imputed). Repeated rows stay: de-duplication of
    amendments is the refresh job's concern.
    """
    typed = with_elections(contributions, calendar).withColumn("quarantine_reason", quarantine_reason())
    good = typed.filter(F.col("quarantine_reason").isNull()).select(
        "transaction_id",
        F.col("recipient_name").alias("candidate_name"),
        "election_date",
        "election_cycle",
        "transaction_date",
        "transaction_amount",
        "donor_entity_type",
        "donor_name",
        "donor_zip",
        "loaded_at",
        "imputed",
        "donor_organization",
        "recipient_committee_name",
        "recipient_candidate_office",
        "recipient_candidate_district",
    )
    bad = typed.filter(F.col("quarantine_reason").isNotNull()).select(
        "transaction_id",
        "loaded_at",
        "recipient_candidate_name",
        "election",
        "election_cycle",
        "transaction_date_text",
        "transaction_amount",
        "quarantine_reason",
    )
    return good, bad


def contributions_before_year(contributions: DataFrame, year: int) -> DataFrame:
    """Filing rows dated in a year strictly before ``year``; bad dates left out."""
    cutoff = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    return (
        contributions.select(
            "transaction_id",
            "loaded_at",
            parse_date_text("transaction_date").alias("transaction_date"),
            "transaction_amount",
        )
        .filter(F.col("transaction_date") < cutoff)
    )
