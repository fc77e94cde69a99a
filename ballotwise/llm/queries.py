"""Corpus jobs by name; each takes a SparkSession and the folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotwise.llm.chat_format import format_chats, read_chats
from ballotwise.llm.collocations import find_collocations
from ballotwise.llm.decontaminate import find_leaks, question_and_answer
from ballotwise.llm.exact_dedup import DigestIndex, find_exact_copies
from ballotwise.llm.language import held_out, identify_languages, learn_profiles
from ballotwise.llm.licenses import find_licenses
from ballotwise.llm.near_dedup import find_near_copies
from ballotwise.llm.packing import pack_documents
from ballotwise.llm.runs import find_runs
from ballotwise.llm.secret_scan import BASE_RULES, ScanLedger, scan_secrets
from ballotwise.llm.token_shards import read_token_shards, write_token_shards
from ballotwise.llm.url_rules import ALLOW, BLOCK, PatternRule, SiteRule, judge_urls
from ballotwise.sources.stages import new_run_dir, write_and_reload


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as seekable token shards and describe what the files hold."""
    path = new_run_dir(spark, "token-shards")
    write_token_shards(_table(spark, data_dir, "documents"), path, word_tokenizer_path())
    return read_token_shards(spark, path).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays; starts a new digest index."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    found = find_exact_copies(_table(spark, data_dir, "documents"), index)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 ids; describes each piece."""
    docs = _table(spark, data_dir, "documents")
    return pack_documents(docs, word_tokenizer_path(), keep_ids=False).drop("ids")


#: Sites that a crawl keeps or leaves out, by host and path.
CRAWL_SITES = (
    SiteRule("org", "/", ALLOW),
    SiteRule("example.org", "/es/", BLOCK),
    SiteRule("example.org", "/en/1", BLOCK),
    SiteRule("com", "/fr/", ALLOW),
    SiteRule("com", "/de/", BLOCK),
)

#: Host names and pages that hold no prose worth keeping.
CRAWL_PATTERNS = tuple(
    PatternRule(p, BLOCK)
    for p in (".adult-", ".ads-", ".adserver.", ".casino-", ".spam-", ".tracker.", "/cart/", "/login/", "/wp-admin/")
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a crawl may keep each page, by its url."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, CRAWL_SITES + CRAWL_PATTERNS).drop("url")


def _span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and place the secrets in every document; starts a new scan ledger."""
    ledger = ScanLedger(spark, new_run_dir(spark, "scan-ledger"))
    found = scan_secrets(_table(spark, data_dir, "documents"), ledger)
    base = [rule.kind for rule in BASE_RULES]

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_span_list(of(*base)), 256).alias("base_sha256"),
        _span_list(F.col("spans")).alias("spans"),
    )


def chat_digests(spark: SparkSession, records: DataFrame) -> DataFrame:
    """Format chat records (conv_id, record), and describe what the written output reads back as."""
    formatted = write_and_reload(format_chats(records), new_run_dir(spark, "formatted-chats"))
    turns = read_chats(formatted)
    # The masked text of a turn is read back too, so the loss columns describe the output, not the input.
    return turns.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias(
            "turns_sha256"
        ),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", held_out().alias("held_out"))
    profiles = learn_profiles(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), profiles)
    return found.drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark."""
    items = question_and_answer(_table(spark, data_dir, "benchmark"))
    return find_leaks(_table(spark, data_dir, "documents"), items)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    found = find_near_copies(_table(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Describe the periodic runs of every document, the longest one, and the text with all runs collapsed."""
    found = find_runs(docs)
    order = F.transform("runs", lambda r: F.struct(-r["length"], r["start"], r["period"], r["length"].alias("length")))
    longest = F.array_min(order)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        F.col("longest.length").alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language."""
    return find_collocations(_table(spark, data_dir, "documents"))
