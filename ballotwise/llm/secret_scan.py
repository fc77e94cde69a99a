"""Find secrets in texts, with a ledger of what has been scanned.

Texts are addressed by their content: however many documents and versions
hold a text, each rule sees it once, ever. The ledger keeps which rules have
seen which text and what they found; a run scans only the pairs it lacks,
then joins the findings back to every document. All of it runs as column
expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ballotwise.llm.joins import join_groups
from ballotwise.llm.rows import row_key
from ballotwise.llm.tables import BucketedTable
from ballotwise.sources.stages import new_run_dir, write_and_reload


class SecretRule(NamedTuple):
    """Matches of ``regex`` whose ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0

    @property
    def version(self) -> str:
        """Changes with every part of the rule."""
        return hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]


#: Values assigned to telling names, access keys, and long hexadecimal runs.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

#: Headers of private keys, and tokens that name their issuer.
MORE_RULES = (
    SecretRule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("issued", "(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{16,}"),
)


class ScanLedger(BucketedTable):
    """A row per text and run that scanned it: the rules that ran, and their spans."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        spans = "ARRAY<STRUCT<start: BIGINT, `end`: BIGINT, version: STRING>>"
        super().__init__(spark, path, f"blob BINARY, versions ARRAY<STRING>, spans {spans}", "blob", buckets)


def _matches(rule: SecretRule) -> Column:
    """Per match: characters since the last one, its length, and whether it counts."""
    regex = F.lit(rule.regex)
    gaps = F.transform(F.split("text", rule.regex, -1), F.length)
    whole = F.transform(F.regexp_extract_all("text", regex, F.lit(0)), F.length)
    group = F.transform(F.regexp_extract_all("text", regex, F.lit(rule.group)), F.length)
    zipped = F.zip_with(whole, group, lambda w, g: F.struct(w.alias("length"), (g >= rule.min_length).alias("counts")))
    zipped = F.zip_with(
        F.slice(gaps, 1, F.size(whole)),
        zipped,
        lambda gap, m: F.struct(gap.alias("gap"), m["length"].alias("length"), m["counts"].alias("counts")),
    )
    return F.when(F.array_contains("missing", rule.version) & F.col("text").rlike(rule.regex), zipped)


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Spans per blob, for texts (blob, text, missing) with any.

    A running sum over the gaps and lengths gives the positions in code
    points, in time linear in the number of matches.
    """
    found = texts.select(
        "blob",
        F.explode(F.array(*[F.struct(F.lit(r.version).alias("version"), _matches(r).alias("found")) for r in rules])).alias("m"),
    ).select("blob", "m.version", F.posexplode("m.found").alias("at", "m"))
    found = found.distinct()  # rows that repeat a document repeat its matches
    upto = Window.partitionBy("blob", "version").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = found.select(
        "blob", "version", "m.length", "m.counts", F.sum(F.col("m.gap").cast("long") + F.col("m.length")).over(upto).alias("end")
    )
    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end", "version")
    return found.where("counts").groupBy("blob").agg(F.array_sort(F.collect_set(span)).alias("spans"))


def scan_secrets(docs: DataFrame, ledger: ScanLedger, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in every row of ``docs`` (doc_id, text).

    Returns doc_id, blob (the text's digest) and spans, an array of start,
    end (code points, end exclusive), order (the rule's place in ``rules``)
    and kind, sorted in that order; empty without findings. A null text
    counts as empty. Matches of one rule never overlap and are found from
    the left; those of different rules may. Repeated rows and null ids keep
    a row each. Other columns are ignored.
    """
    versions = F.array(*[F.lit(r.version) for r in rules])
    keyed = docs.select(F.col("doc_id").cast("long"), *row_key(), "text").withColumnRenamed("digest", "blob")
    paths = write_and_reload(keyed.drop("text"), new_run_dir(docs.sparkSession, "text-paths"))
    blobs = paths.groupBy("blob").agg(F.min("path").alias("path"), F.count(F.lit(1)).alias("copies"))

    seen = ledger.read().groupBy("blob").agg(F.flatten(F.collect_list("versions")).alias("seen"))
    missing = F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.join(seen, "blob", "left").select("blob", "path", missing.alias("missing")).where(F.size("missing") > 0)
    texts = keyed.join(unseen.hint("shuffle_hash"), ["blob", "path"]).select("blob", "text", "missing")
    scanned = unseen.join(_scan(texts, rules), "blob", "left")
    ledger.append(
        scanned.select("blob", F.col("missing").alias("versions"), F.coalesce("spans", F.array().cast(ledger.read().schema["spans"].dataType)).alias("spans"))
    )

    kinds = {r.version: (k, r.kind) for k, r in enumerate(rules)}
    order = F.create_map(*[F.lit(x) for v, (k, _) in kinds.items() for x in (v, k)])
    kind = F.create_map(*[F.lit(x) for v, (_, name) in kinds.items() for x in (v, name)])
    # Two jobs that scan a text at once both enter its spans.
    current = F.filter(F.array_distinct(F.flatten(F.collect_list("spans"))), lambda s: F.array_contains(versions, s["version"]))
    named = F.transform(
        current,
        lambda s: F.struct(
            s["start"].alias("start"), order[s["version"]].alias("order"), s["end"].alias("end"), kind[s["version"]].alias("kind")
        ),
    )
    findings = ledger.read().groupBy("blob").agg(F.array_sort(named).alias("spans"))
    return join_groups(
        paths.select("doc_id", "blob"), blobs.select("blob", "copies").join(findings, "blob"), "blob", "copies"
    ).select("doc_id", "blob", "spans")
