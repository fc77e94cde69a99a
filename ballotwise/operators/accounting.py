"""Where the filed money ends up, and which donors gave a candidate too much."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ballotwise.config import CAND, DEFAULT_BUDGET
from ballotwise.operators.distance import zip5
from ballotwise.operators.linkage import resolve_names

MONEY = "decimal(18,2)"


def account_for_money(filings: DataFrame, name_map: DataFrame, cand_keys: DataFrame) -> DataFrame:
    """Every filing row by election date and by the first step of the linking that it fails, if any.

    ``filings`` are all rows with parsed dates (see ``with_elections``),
    repeated ones included. They are summed per recipient as filed before
    names are looked up. ``linked_rows`` counts the rows that linking makes
    of them, one for each contest in which the name stands that day.
    """
    dated = F.col("transaction_date").isNotNull()
    summed = filings.groupBy("recipient_candidate_name", "recipient_name", "election_date", dated.alias("dated")).agg(
        F.count(F.lit(1)).alias("filings"), F.sum("transaction_amount").alias("amount")
    )
    standing = cand_keys.groupBy("candidate_name", "election_date").agg(F.count(F.lit(1)).alias("contests"))
    placed = resolve_names(summed, name_map).join(standing, ["candidate_name", "election_date"], "left")
    status = (
        F.when(~F.col("dated"), "no_date")
        .when(F.col("election_date").isNull(), "no_election")
        .when(F.col("candidate_name").isNull(), "no_match")
        .when(F.col("contests").isNull(), "not_running")
        .otherwise("linked")
    )
    linked = F.when(F.col("status") == "linked", F.col("filings") * F.col("contests")).otherwise(0)
    # Every recipient has one row for each election date and status.
    return placed.withColumn("status", status).groupBy("election_date", "status").agg(
        F.sum("filings").alias("filings"),
        F.count("recipient_candidate_name").alias("recipients"),
        F.sum("amount").cast(MONEY).alias("amount"),
        F.sum(linked).alias("linked_rows"),
    )


def gifts_over_limit(
    filings: DataFrame, name_map: DataFrame, cand_keys: DataFrame, limit: Decimal | int = DEFAULT_BUDGET
) -> DataFrame:
    """Individual donors (donor_name, zip5) whose gifts to one candidate for one election exceed ``limit``.

    Only the latest version of each transaction counts, so an amendment can
    clear a donor, as a refund can. ``exceeded_on`` is the first day at whose
    end the gifts so far were above the limit.
    """
    columns = ["recipient_name", "election_date", "transaction_date", "transaction_amount", "donor_entity_type", "donor_name", "donor_zip"]
    latest = filings.groupBy("transaction_id").agg(F.max_by(F.struct(*columns), "loaded_at").alias("r")).select("r.*")
    gifts = latest.where(
        "donor_entity_type = 'IND' AND donor_name IS NOT NULL AND donor_zip IS NOT NULL"
        " AND transaction_date IS NOT NULL AND election_date IS NOT NULL"
    )
    sums = [F.sum("amount").alias("amount"), F.sum("gifts").alias("gifts")]
    donor = ["donor_name", "zip5"]
    daily = gifts.groupBy("recipient_name", "election_date", "donor_name", zip5("donor_zip").alias("zip5"), "transaction_date").agg(
        F.sum("transaction_amount").alias("amount"), F.count(F.lit(1)).alias("gifts")
    )
    key = ["candidate_name", "election_date", *donor]
    daily = resolve_names(daily, name_map).where("candidate_name IS NOT NULL").groupBy(*key, "transaction_date").agg(*sums)
    # A row per day at most, however often a donor gives.
    upto = F.sum("amount").over(Window.partitionBy(*key).orderBy("transaction_date"))
    cap = F.lit(limit).cast(MONEY)
    above = daily.withColumn("above", upto > cap).groupBy(*key).agg(*sums, F.min(F.when(F.col("above"), F.col("transaction_date"))).alias("exceeded_on"))
    total = F.col("amount").cast(MONEY)
    return above.where(F.col("amount") > cap).join(cand_keys, ["candidate_name", "election_date"]).select(
        *CAND, *donor, "gifts", total.alias("total"), (total - cap).cast(MONEY).alias("excess"), "exceeded_on"
    )
