"""The stored contribution table and running totals: latest versions, idempotent, resumable."""

from __future__ import annotations

from importlib import import_module

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ballotwise.sources import read_contributions, table_path
from ballotwise.streaming import TransactionStore, refresh, stored_table, stream_recipient_totals


def _expected(folder):
    c = pd.read_parquet(f"{folder}/contributions.parquet")
    c["loaded_at"] = c["loaded_at"].dt.tz_localize(None)
    versions = c.groupby("transaction_id")["loaded_at"].nunique()
    latest = c.sort_values("loaded_at").groupby("transaction_id").tail(1).set_index("transaction_id")
    return {i: (float(latest.loc[i, "transaction_amount"]), int(versions[i])) for i in latest.index}


def _state(df):
    return {r.transaction_id: (float(r.transaction_amount), r.versions) for r in df.collect()}


def test_refresh_in_slices_equals_expected(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    source = read_contributions(spark, table_path(folder, "contributions"))
    store = TransactionStore(spark, str(tmp_path / "store"))
    lo, hi = source.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    mid = lo + (hi - lo) / 2
    assert refresh(store, source, up_to=mid)
    # A rerun of the same night changes nothing.
    assert not refresh(store, source, up_to=mid)
    # A restart: a new handle on the same folder resumes from the high-water mark.
    resumed = TransactionStore(spark, str(tmp_path / "store"))
    assert refresh(resumed, source)
    assert _state(stored_table(resumed)) == _expected(folder)


def test_replayed_batch_is_ignored(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    source = read_contributions(spark, table_path(folder, "contributions"))
    store = TransactionStore(spark, str(tmp_path / "store"))
    assert store.merge(source, 1)
    first = _state(stored_table(store))
    assert not store.merge(source, 1)
    assert store.merge(source, 2)
    assert _state(stored_table(store)) == first == _expected(folder)


def test_stream_totals(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    got = stream_recipient_totals(spark, f"{folder}/contributions.parquet", str(tmp_path / "work"))
    c = pd.read_parquet(f"{folder}/contributions.parquet")
    latest = c.sort_values("loaded_at").groupby("transaction_id").tail(1)
    exp = latest.groupby("recipient_candidate_name").agg(n=("transaction_id", "count"), s=("transaction_amount", "sum"))
    rows = {r.recipient_candidate_name: (r.transactions, float(r.total_amount)) for r in got.collect()}
    assert rows == {k: (int(v.n), pytest.approx(float(v.s))) for k, v in exp.iterrows()}
    # Running again over the same checkpoint processes nothing new and keeps the totals.
    again = stream_recipient_totals(spark, f"{folder}/contributions.parquet", str(tmp_path / "work"))
    assert sorted(again.collect()) == sorted(got.collect())


def test_rows_that_share_the_mark_in_a_later_export(spark, data_root, tmp_path):
    source = read_contributions(spark, table_path(f"{data_root}/sf0.001", "contributions"))
    high = source.agg(F.max("loaded_at")).first()[0]
    late = source.limit(1).withColumns({"transaction_id": F.lit(-5).cast("long"), "loaded_at": F.lit(high)})
    store = TransactionStore(spark, str(tmp_path / "store"))
    assert refresh(store, source)
    assert refresh(store, source.unionByName(late))
    assert not refresh(store, source.unionByName(late))
    assert stored_table(store).where("transaction_id = -5").count() == 1


def test_snapshots_and_what_a_refresh_reads(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(import_module("ballotwise.streaming.store"), "BATCHES_PER_SNAPSHOT", 2)
    folder = f"{data_root}/odd"
    source = read_contributions(spark, table_path(folder, "contributions"))
    store = TransactionStore(spark, str(tmp_path / "store"))
    lo, hi = source.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    for k in range(1, 5):
        night = lo + (hi - lo) * k / 4
        refresh(store, source, up_to=night)
        _, mark, _ = store.last_commit()
        arrived = {tuple(r) for r in store.arrived_since(mark).collect()}
        assert arrived == {tuple(r) for r in source.where(F.col("loaded_at").between(mark, night)).select("transaction_id", "loaded_at").collect()}
    commits = store.commits().orderBy("version").collect()
    assert [c.snapshot for c in commits] == [False, False, False, True, False]
    assert len(store.current().inputFiles()) < len(store._read([c.folder for c in commits]).inputFiles())
    assert not refresh(store, source)
    assert _state(stored_table(store)) == _expected(folder)
    # The newest batch alone has reached the mark.
    assert all(commits[-1].folder in f for f in store.arrived_since(mark).inputFiles())


def test_stream_over_part_files_and_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    whole = f"{data_root}/sf0.001/contributions.parquet"
    expected = stream_recipient_totals(spark, whole, str(tmp_path / "whole")).collect()
    parts = str(tmp_path / "parts.parquet")
    spark.read.parquet(whole).repartition(3).write.parquet(parts)

    def stop(*_):
        raise RuntimeError("stopped before the totals")

    with monkeypatch.context() as patch:
        patch.setattr(import_module("ballotwise.streaming.refresh"), "recipient_totals", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            stream_recipient_totals(spark, parts, str(tmp_path / "work"), max_files_per_trigger=1)
    found = stream_recipient_totals(spark, parts, str(tmp_path / "work"), max_files_per_trigger=1).collect()
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_nothing_to_stream(spark, data_root, tmp_path):
    empty = str(tmp_path / "none.parquet")
    read_contributions(spark, table_path(f"{data_root}/sf0.001", "contributions")).limit(0).write.parquet(empty)
    assert stream_recipient_totals(spark, empty, str(tmp_path / "work")).count() == 0


def test_batches_are_stored_without_a_shuffle(spark, data_root, tmp_path, monkeypatch, capsys):
    folder = f"{data_root}/odd"
    source = read_contributions(spark, table_path(folder, "contributions"))
    store = TransactionStore(spark, str(tmp_path / "store"))
    with monkeypatch.context() as patch:
        patch.setattr(import_module("ballotwise.streaming.store"), "_latest", None)
        assert store.merge(source)
    stored_table(store).explain()
    plan = capsys.readouterr().out
    assert "donor_entity_type" in plan and "recipient_committee_name" not in plan
    assert _state(stored_table(store)) == _expected(folder)


def test_totals_read_only_the_columns_they_sum(spark, data_root, tmp_path, monkeypatch):
    asked, current = [], TransactionStore.current
    monkeypatch.setattr(TransactionStore, "current", lambda self, *columns: asked.append(current(self, *columns)) or asked[-1])
    stream_recipient_totals(spark, f"{data_root}/sf0.001/contributions.parquet", str(tmp_path / "work"))
    assert set(asked[-1].columns) == {"transaction_id", "recipient_candidate_name", "transaction_amount", "loaded_at", "seen"}
