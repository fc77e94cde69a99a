"""Yearly CSV exports: any order of columns and any split of rows give the tables that were exported."""

from __future__ import annotations

import csv
import random
from collections import Counter

from ballotwise.plans.queries import link_contributions, link_csv_exports
from ballotwise.sources import read_contributions, read_results, table_path
from ballotwise.sources.tables import RAW_CONTRIBUTION_HEADERS, RAW_RESULTS_HEADERS


def export(rows, headers: dict[str, str], folder, seed: int, files: int) -> list[str]:
    """Write each row to one of some Latin-1 CSV files, each with its own order of columns."""
    rng = random.Random(seed)
    folder.mkdir()
    shares = [[] for _ in range(files)]
    for row in rows:
        rng.choice(shares).append(row)
    paths = []
    for k, share in enumerate(shares):
        columns = rng.sample(list(headers), len(headers))
        paths.append(str(folder / f"{2016 + k}.csv"))
        with open(paths[-1], "w", encoding="latin-1", errors="replace", newline="") as f:
            writer = csv.writer(f)
            writer.writerow(columns)
            writer.writerows([row[headers[c]] for c in columns] for row in share)
    return paths


def test_text_survives(spark, tmp_path):
    names = ["  outer blanks ", "0042", 'a "quoted", name', "back\\slash", "Né", "snow ☃ man", "", None, "two\nlines", "#5", "'", "\ttab"]
    blank = dict.fromkeys(RAW_CONTRIBUTION_HEADERS.values())
    rows = [blank | {"donor_name": n, "donor_zip": n, "transaction_amount": "-12.50", "election_cycle": "x"} for n in names]
    for files, part in ((1, rows), (3, rows), (2, [r for r in rows if r["donor_name"] != "two\nlines"])):
        paths = export(part, RAW_CONTRIBUTION_HEADERS, tmp_path / f"{files}-files", files, files)
        found = read_contributions(spark, paths, "csv").collect()
        expected = Counter((r["donor_name"] or "").replace("☃", "?") or None for r in part)
        assert Counter(r.donor_name for r in found) == Counter(r.donor_zip for r in found) == expected
        assert {(str(r.transaction_amount), r.election_cycle, r.transaction_id, r.loaded_at) for r in found} == {("-12.50", None, None, None)}


def test_exports_link_as_the_tables_do(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    filings = read_contributions(spark, table_path(folder, "contributions")).collect()
    results = read_results(spark, table_path(folder, "results")).collect()
    columns = ["contest_name", "election_date", "candidate_name", "transaction_date", "transaction_amount", "donor_entity_type"]
    expected = Counter(tuple(r) for r in link_contributions(spark, folder).select(*columns).collect())
    for seed, files in ((1, 2), (2, 4)):
        money = export(filings, RAW_CONTRIBUTION_HEADERS, tmp_path / f"money-{seed}", seed, files)
        votes = export(results, RAW_RESULTS_HEADERS, tmp_path / f"votes-{seed}", seed, files)
        linked = link_csv_exports(spark, folder, money, votes).collect()
        assert Counter(tuple(r[c] for c in columns) for r in linked) == expected
        donors = {(r.donor_name, r.donor_zip) for r in filings}
        assert {(r.donor_name, r.donor_zip) for r in linked if r.transaction_date} <= donors
