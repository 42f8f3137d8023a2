"""Account maintenance on small made-up accounts and requests (e-mails and
passwords are invented for the tests)."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cadlake.layouts import ACCOUNT_SCHEMA
from cadlake.plans import accounts
from cadlake.streaming.account_requests import accounts_from_requests, erasure_events, signup_events

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)
SIGNUP_DDL = "pedido_id long, recebido_em timestamp_ntz, canal string, nome string, email string, senha string"


def _accounts(spark, emails):
    rows = [(i + 1, f"n{i}", e, "h", True) for i, e in enumerate(emails)]
    return spark.createDataFrame(rows, ACCOUNT_SCHEMA)


def _signups(spark, rows):
    return spark.createDataFrame(
        [(pid, T0 + dt.timedelta(minutes=m), "api", nome, email, senha) for pid, m, nome, email, senha in rows],
        SIGNUP_DDL,
    )


def test_insert_if_absent_first_wins(spark):
    table = _accounts(spark, ["a@x"])
    reqs = _signups(spark, [(1, 0, "A", "a@x", "12345678"), (2, 1, "B", "b@x", "12345678"),
                            (3, 2, "B2", "b@x", "12345678"), (4, 3, "C", "A@x", "12345678"),
                            (4, 3, "C", "A@x", "12345678"), (5, 4, "N", None, "12345678")])
    inserted, rejected = accounts.insert_new_emails(table, reqs)
    assert sorted((r.pedido_id, r.email) for r in inserted.collect()) == [(2, "b@x"), (4, "A@x")]
    assert sorted(r.pedido_id for r in rejected.collect()) == [1, 3]


def test_validation_rules_in_order(spark):
    table = _accounts(spark, ["a@x"])
    reqs = _signups(spark, [(1, 0, None, "z@x", "1"), (2, 1, "B", "b@x", "short"),
                            (3, 2, "A", "a@x", "12345678"), (4, 4, "B", "b@x", "12345678"),
                            (5, 3, "B", "b@x", "12345678"), (6, 5, "", "ação", "12345678")])
    got = {r.pedido_id: (r.valido, r.motivo) for r in accounts.validate_account_requests(table, reqs).collect()}
    assert got == {1: (False, "dados_ausentes"), 2: (False, "senha_curta"), 3: (False, "email_existente"),
                   4: (False, "email_repetido"), 5: (True, None), 6: (True, None)}


def test_register_assigns_ids_and_is_idempotent(spark):
    table = _accounts(spark, ["a@x", "b@x"])
    reqs = _signups(spark, [(10, 5, "C", "c@x", "12345678"), (11, 1, "D", "d@x", "12345678"),
                            (12, 1, "E", "e@x", "1")])
    new, rejected = accounts.register_accounts(table, reqs)
    rows = {r.email: r for r in new.collect()}
    assert (rows["d@x"].id, rows["c@x"].id) == (3, 4)
    assert rows["c@x"].is_active and "12345678" not in rows["c@x"].senha_hash
    assert [r.pedido_id for r in rejected.collect()] == [12]
    again, _ = accounts.register_accounts(new, reqs)
    assert again.count() == new.count()


def test_erase_and_lookup(spark):
    table = _accounts(spark, ["a@x", "b@x"])
    keys = spark.createDataFrame([("a@x",), ("zz@x",), (None,), ("a@x",), ("B@x",)], "email string")
    left = accounts.erase_accounts(table, keys)
    assert [r.email for r in left.collect()] == ["b@x"]
    assert accounts.erase_accounts(left, keys).count() == 1
    assert [r.email for r in accounts.lookup_accounts(table, keys).collect()] == ["a@x"]


def _replay(originals, events):
    """Apply requests one by one in request-time order (brute force)."""
    live = {e: ("orig", i) for i, e in originals}
    seen = set()
    for tipo, pid, ts, email, valid in sorted(events, key=lambda e: (e[2], 0 if e[0] == "cadastro" else 1, e[1])):
        if (tipo, pid) in seen or email is None:
            continue
        seen.add((tipo, pid))
        if tipo == "exclusao":
            live.pop(email, None)
        elif valid and email not in live:
            live[email] = ("new", pid)
    return live


def test_stream_result_matches_sequential_replay(spark):
    rng = random.Random(7)
    emails = [f"u{i}@x" for i in range(6)] + ["U0@x"]
    originals = [(1, "u0@x"), (2, "u1@x")]
    signups, erasures = [], []
    for pid in range(1, 80):
        email = rng.choice(emails + [None])
        senha = rng.choice(["12345678", "curta", None])
        signups.append((pid, rng.randint(0, 30), "n", email, senha))
    signups += signups[:5]
    for pid in range(1, 30):
        erasures.append((1000 + pid, T0 + dt.timedelta(minutes=rng.randint(0, 30)), rng.choice(emails + [None])))
    table = spark.createDataFrame([(i, "n", e, "h", True) for i, e in originals], ACCOUNT_SCHEMA)
    s_df = _signups(spark, signups)
    e_df = spark.createDataFrame(erasures, "pedido_id long, recebido_em timestamp_ntz, email string")
    events = signup_events(s_df).unionByName(erasure_events(e_df))
    got = {r.email: r.id for r in accounts_from_requests(table, events).collect()}
    brute_events = [("cadastro", p, T0 + dt.timedelta(minutes=m), e, n is not None and e is not None
                     and s is not None and len(s) >= 8) for p, m, n, e, s in signups]
    brute_events += [("exclusao", p, ts, e, True) for p, ts, e in erasures]
    want = _replay(originals, brute_events)
    assert set(got) == set(want)
    for email, (kind, ref) in want.items():
        assert got[email] == (ref if kind == "orig" else 2 + ref)


def test_number_in_order_dense_across_partitions(spark):
    from cadlake.operators.keyed import number_in_order

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    rows = number_in_order(df, [F.asc("k")], 100).orderBy("k").collect()
    assert [r.id for r in rows] == list(range(101, 5101))


def test_first_per_key_with_a_hot_key(spark):
    from cadlake.operators.keyed import first_per_key

    df = spark.range(20000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("email"),
        (F.lit(20000) - F.col("id")).alias("pedido_id"),
        F.lit(T0).alias("recebido_em"),
    )
    first = {r.email: r.pedido_id for r in first_per_key(df, "email", ["recebido_em", "pedido_id"]).collect()}
    assert first["hot"] == 1
    assert len(first) == 1 + 6667


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
