"""Company groups, company history and the opening forecast against plain Python on small rows."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadlake import jobs
from cadlake.plans import forecast, history, profiles
from cadlake.sources.tables import snapshot_table

STATES = "cnpj_basico string, razao_social string, natureza_juridica int, capital_social decimal(18,2)"
BRANCHES = "cnpj_basico string, correio_eletronico string"


def _groups_by_hand(rows):
    """Merge overlapping sets of companies until none overlap."""
    shared = {}
    for key, email in rows:
        email = email and email.strip().lower()
        if key is not None and email and email != "null":
            shared.setdefault(email, set()).add(key.lstrip("0"))
    groups = []
    for members in shared.values():
        touching = [g for g in groups if g & members]
        groups = [g for g in groups if not g & members] + [members.union(*touching)]
    return {k: (min(g), len(g)) for g in groups if len(g) > 1 for k in g}


def test_company_groups(spark):
    rng = random.Random(3)
    # Made-up companies and addresses: one chain of links, one address used by many, odd spellings.
    rows = [(f"{k:04}", f"p{k + d}@x.br") for k in range(10, 30) for d in (0, 1)]
    rows += [(f"{k:04}", " Contador@x.br " if k % 2 else "contador@x.br") for k in range(100, 180)]
    rows += [(f"{rng.randrange(200, 500):04}", f"q{rng.randrange(250)}@x.br") for _ in range(200)]
    rows += [(None, "p11@x.br"), ("0011", None), ("0600", ""), ("0601", " "), ("0602", "NULL"), ("0603", "NULL"), ("0000", "p30@x.br")]
    companies = spark.createDataFrame([(str(k), "A", 1, Decimal(k)) for k in range(10, 400)], STATES)
    found = profiles.company_groups(spark.createDataFrame(rows * 2, BRANCHES), companies).collect()
    expected = _groups_by_hand(rows)
    assert {r[0]: (r[1], r[2]) for r in found} == expected and len(found) == len(expected)
    capital = Counter()
    for key, (group, _) in expected.items():
        capital[group] += int(key) if key and 10 <= int(key) < 400 else 0
    assert all(r["capital_grupo"] == capital[r["grupo"]] for r in found)
    assert profiles.company_groups(spark.createDataFrame([], BRANCHES), companies).count() == 0


def _versions_by_hand(snapshots):
    found = []
    for key in {k for _, s in snapshots for k in s}:
        open_version = None
        for day, states in snapshots:
            if open_version and (key not in states or states[key] != open_version[1]):
                found.append((key, open_version[0], day, *open_version[1]))
                open_version = None
            if key in states and not open_version:
                open_version = (day, states[key])
        if open_version:
            found.append((key, open_version[0], None, *open_version[1]))
    return sorted(found, key=repr)


def test_history_follows_snapshots(spark):
    rng = random.Random(5)
    days = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]
    snapshots = [(d, {str(k): (rng.choice(["A", None]), 1, Decimal(rng.choice([5, 6]))) for k in range(40) if rng.random() < 0.7}) for d in days]
    versions = spark.createDataFrame([], history.HISTORY_SCHEMA)

    def apply(versions, day, states):
        frame = spark.createDataFrame([(k, *v) for k, v in states.items()], STATES)
        rows = history.with_snapshot(versions, frame, day).collect()
        return spark.createDataFrame(rows, history.HISTORY_SCHEMA)

    for at, (day, states) in enumerate(snapshots):
        wrong_first = {k: ("TYPO", 1, Decimal(1)) for k in list(states)[::3]}
        versions = apply(versions, day, wrong_first)  # a snapshot that is corrected afterwards leaves no trace
        for _ in range(2):
            versions = apply(versions, day, states)
            assert sorted(map(tuple, versions.collect()), key=repr) == _versions_by_hand(snapshots[: at + 1])


def test_history_table_refuses_earlier_snapshots(spark, data_dir, tmp_dir):
    companies = snapshot_table(spark, os.path.join(data_dir, "sf0.001"), "empresas")
    once = history.record_snapshot(spark, companies, dt.date(2026, 1, 1), tmp_dir)
    assert once.count() == once.select("cnpj_basico").distinct().count() > 0
    with pytest.raises(ValueError):
        history.record_snapshot(spark, companies, dt.date(2025, 12, 1), tmp_dir)


@pytest.mark.parametrize("start", [dt.date(2023, 7, 1), dt.date(2025, 2, 1)])
def test_forecast_beats_last_year(spark, data_dir, start):
    folder = os.path.join(data_dir, "sf0.01")
    expected = {(r["uf"], r["mes"]): r["previsto"] for r in jobs.opening_forecast(spark, folder, start).collect()}
    rows = jobs.silver.silver_branches(snapshot_table(spark, folder, "estabelecimentos"), F.col("uf").alias("uf"))
    true = Counter({(r[0], r[1]): r[2] for r in rows.groupBy("uf", F.trunc("data_abertura", "month")).count().collect()})
    assert len(expected) == 12 * len({uf for uf, _ in expected}) and min(m for _, m in expected) == start

    def miss(guess):
        return sum(abs(guess(*key) - true[key]) for key in expected)

    assert miss(lambda uf, month: expected[uf, month]) < miss(lambda uf, month: true[uf, month.replace(year=month.year - 1)])


def test_forecast_of_few_openings(spark):
    schema = "uf string, data_abertura string"
    rows = [("SP", "20240110"), ("SP", "20250201"), ("AC", "19990101"), (None, "20240101"), ("RJ", "20250301"), ("RJ", "2024")]
    found = forecast.openings(spark.createDataFrame(rows, schema)).collect()
    assert Counter(r["uf"] for r in found) == {"SP": 12, "AC": 12} and all(r["previsto"] >= 0 for r in found)
    assert forecast.openings(spark.createDataFrame([], schema)).count() == 0
    with pytest.raises(ValueError):
        forecast.openings(spark.createDataFrame(rows, schema), dt.date(2025, 2, 2))
