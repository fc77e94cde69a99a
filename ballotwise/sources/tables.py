"""Readers for the raw campaign tables, always with an explicit schema.

Yearly exports can arrive as several files whose columns are ordered
differently; they are read one by one and stacked by column name so a
column never lands under the wrong header.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CONTRIBUTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("recipient_candidate_name", T.StringType()),
        T.StructField("election", T.StringType()),
        T.StructField("election_cycle", T.IntegerType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("transaction_amount", T.DecimalType(18, 2)),
        T.StructField("donor_entity_type", T.StringType()),
        T.StructField("donor_name", T.StringType()),
        T.StructField("donor_zip", T.StringType()),
        T.StructField("donor_organization", T.StringType()),
        T.StructField("recipient_committee_name", T.StringType()),
        T.StructField("recipient_candidate_office", T.StringType()),
        T.StructField("recipient_candidate_district", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("election_date", T.StringType()),
        T.StructField("county_name", T.StringType()),
        T.StructField("contest_name", T.StringType()),
        T.StructField("candidate_name", T.StringType()),
        T.StructField("party_name", T.StringType()),
        T.StructField("party_id", T.IntegerType()),
        T.StructField("incumbent_flag", T.StringType()),
        T.StructField("write_in_flag", T.StringType()),
        T.StructField("vote_total", T.LongType()),
    ]
)

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("election_date", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("election_type", T.StringType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("party", T.StringType()),
        T.StructField("priority", T.StringType()),
        T.StructField("as_of", T.DateType()),
        T.StructField("budget", T.DecimalType(18, 2)),
    ]
)

GEO_PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("lat_a", T.DoubleType()),
        T.StructField("long_a", T.DoubleType()),
        T.StructField("lat_b", T.DoubleType()),
        T.StructField("long_b", T.DoubleType()),
    ]
)

LATER_FILINGS_SCHEMA = T.StructType(
    [T.StructField("transaction_id", T.LongType()), T.StructField("recipient_candidate_name", T.StringType())]
)

ZIP_COORDINATES_SCHEMA = T.StructType(
    [T.StructField("zip", T.StringType()), T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

ADDRESSES_SCHEMA = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("contest_name", T.StringType()),
        T.StructField("election_date", T.DateType()),
        T.StructField("candidate_name", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

# Yearly CSV exports are written in Latin-1.
EXPORT_ENCODING = "ISO-8859-1"

# Header names of the filing export, mapped to the column names used here.
RAW_CONTRIBUTION_HEADERS = {
    "RecipientCandidateNameNormalized": "recipient_candidate_name",
    "Election": "election",
    "ElectionCycle": "election_cycle",
    "TransactionDate": "transaction_date",
    "TransactionAmount": "transaction_amount",
    "DonorEntityType": "donor_entity_type",
    "DonorNameNormalized": "donor_name",
    "DonorZipCode": "donor_zip",
    "DonorOrganization": "donor_organization",
    "RecipientCommitteeNameNormalized": "recipient_committee_name",
    "RecipientCandidateOffice": "recipient_candidate_office",
    "RecipientCandidateDistrict": "recipient_candidate_district",
}

# Upper-case results headers, mapped to the column names used here.
RAW_RESULTS_HEADERS = {f.name.upper(): f.name for f in RESULTS_SCHEMA.fields}


def table_path(data_dir: str, name: str) -> str:
    """Location of one named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def union_by_name(*frames: DataFrame) -> DataFrame:
    """UNION ALL aligned by column name; a column missing on one side is null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _as_list(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def canonical_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename raw export headers to canonical names; other columns pass through."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in the schema's types: empty text, bad values and missing columns are null."""
    present = set(df.columns)
    return df.select(
        *[(F.nullif(F.col(f.name), F.lit("")) if f.name in present else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def _goes_over_lines(spark: SparkSession, path: str) -> bool:
    """Whether quoted text in a CSV file holds a line break: some line then has an odd number of quotes."""
    # Read with a separator that no text uses, a line is one column.
    lines = spark.read.option("encoding", EXPORT_ENCODING).option("sep", "\u0001").option("quote", "").schema("line string").csv(path)
    quotes = F.length(F.regexp_replace("line", '[^"]', ""))
    return not lines.where(quotes % 2 == 1).isEmpty()


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, headers: dict[str, str]) -> DataFrame:
    """One CSV export with a header line, its columns in any order.

    Text survives as it is, outer blanks and leading zeros included. Only a
    file whose text goes over lines is read whole by one task; others are split.
    """
    reader = spark.read.option("header", True).option("encoding", EXPORT_ENCODING).option("escape", '"')
    raw = reader.option("multiLine", _goes_over_lines(spark, path)).csv(path)
    return _typed(canonical_columns(raw, headers), schema)


def read_table(
    spark: SparkSession,
    paths: str | Iterable[str],
    schema: T.StructType,
    fmt: str = "parquet",
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Read one or more files of one table with a fixed schema.

    Parquet is read with the schema directly. CSV exports are read one by
    one (see :func:`read_csv_export`). Several files are stacked by name.
    """
    if fmt == "csv":
        return union_by_name(*[read_csv_export(spark, path, schema, headers or {}) for path in _as_list(paths)])
    return union_by_name(*[spark.read.schema(schema).format(fmt).load(path) for path in _as_list(paths)])


def read_contributions(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Raw contribution filings, one row per filed transaction version."""
    return read_table(spark, paths, CONTRIBUTIONS_SCHEMA, fmt, RAW_CONTRIBUTION_HEADERS)


def read_results(spark: SparkSession, paths: str | Iterable[str], fmt: str = "parquet") -> DataFrame:
    """Raw ballot results, one row per candidate, contest and county."""
    return read_table(spark, paths, RESULTS_SCHEMA, fmt, RAW_RESULTS_HEADERS)


def read_calendar(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Statewide election calendar."""
    return read_table(spark, path, CALENDAR_SCHEMA, fmt)


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Stored donor recommendation requests."""
    return read_table(spark, path, REQUESTS_SCHEMA, fmt)


def read_geo_pairs(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Donor and candidate coordinate pairs."""
    return read_table(spark, path, GEO_PAIRS_SCHEMA, fmt)


class CampaignTables:
    """Lazy handles on the campaign tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def contributions(self) -> DataFrame:
        return read_contributions(self.spark, table_path(self.data_dir, "contributions"))

    def results(self) -> DataFrame:
        return read_results(self.spark, table_path(self.data_dir, "results"))

    def calendar(self) -> DataFrame:
        return read_calendar(self.spark, table_path(self.data_dir, "election_calendar"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, table_path(self.data_dir, "donor_requests"))

    def later_filings(self) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, "later_filings"), LATER_FILINGS_SCHEMA)

    def geo_pairs(self) -> DataFrame:
        return read_geo_pairs(self.spark, table_path(self.data_dir, "geo_pairs"))

    def zip_coordinates(self) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, "zip_coordinates"), ZIP_COORDINATES_SCHEMA)

    def addresses(self) -> DataFrame:
        return read_table(self.spark, table_path(self.data_dir, "candidate_addresses"), ADDRESSES_SCHEMA)


class CsvExports(CampaignTables):
    """The same tables, with filings and results from yearly CSV exports."""

    def __init__(self, spark: SparkSession, data_dir: str, filings: Iterable[str], results: Iterable[str]):
        super().__init__(spark, data_dir)
        self.filings_files, self.results_files = list(filings), list(results)

    def contributions(self) -> DataFrame:
        return read_contributions(self.spark, self.filings_files, "csv")

    def results(self) -> DataFrame:
        return read_results(self.spark, self.results_files, "csv")
