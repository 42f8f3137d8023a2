"""Batch jobs on the dashboard's accounts table.

The accounts table is keyed by e-mail, compared as exact text (case and white
space count).  Sign-up and erasure requests may be delivered twice; a
repeated ``pedido_id`` is one request.  Requests are applied in the order of
``recebido_em`` and then ``pedido_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadlake.functions import trim_text
from cadlake.operators.keyed import (
    erase_by_key,
    first_per_key,
    insert_if_absent,
    lookup_by_key,
    number_in_order,
    validate_rows,
)
from cadlake.session import staged

REQUEST_ORDER = ["recebido_em", "pedido_id"]
MIN_PASSWORD_LENGTH = 8
ACCOUNT_COLUMNS = ["id", "nome", "email", "senha_hash", "is_active"]


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per ``pedido_id``: repeated deliveries are copies of one request."""
    return requests.dropDuplicates(["pedido_id"])


def password_hash(email, senha):
    """One-way, salted SHA-256 of the password; the plain text is never stored."""
    return F.concat(
        F.lit("sha256$"),
        F.sha2(F.concat(F.lit("cadlake:"), email, F.lit(":"), senha), 256),
    )


def known_emails(accounts: DataFrame, requests: DataFrame) -> DataFrame:
    """Per e-mail of ``requests``: its first request, and whether an account has it.

    Requests are reduced to one row per e-mail, within each task first, before
    they meet the accounts.  Written to a table, the result joins back as a
    plain scan, which lets Spark split an e-mail that has very many requests.
    """
    firsts = first_per_key(requests.select("pedido_id", "email", "recebido_em"), "email", REQUEST_ORDER)
    taken = accounts.select("email").distinct().withColumn("_account", F.lit(True))
    return firsts.join(taken, "email", "left").select("email", F.col("pedido_id").alias("_first"), F.col("_account").isNotNull().alias("_taken"))


def validate_account_requests(accounts: DataFrame, signups: DataFrame) -> DataFrame:
    """Each sign-up request with ``valido`` and the first failed rule as ``motivo``.

    Rules, in order: ``dados_ausentes`` (nome, email or senha missing),
    ``senha_curta`` (fewer than 8 characters), ``email_existente`` (an account
    has the e-mail), ``email_repetido`` (an earlier accepted request has it).
    """
    complete = validate_rows(
        unique_requests(signups),
        [
            ("dados_ausentes", F.col("nome").isNull() | F.col("email").isNull() | F.col("senha").isNull()),
            ("senha_curta", F.char_length("senha") < F.lit(MIN_PASSWORD_LENGTH)),
        ],
    )
    known = staged(known_emails(accounts, complete.filter(F.col("motivo").isNull())), "known-emails")
    out = complete.join(known, "email", "left")
    taken = F.when(F.col("_taken"), F.lit("email_existente")).when(F.col("pedido_id") != F.col("_first"), F.lit("email_repetido"))
    motivo = F.coalesce(F.col("motivo"), taken)
    return out.withColumn("motivo", motivo).withColumn("valido", F.col("motivo").isNull()).drop("_taken", "_first")


def register_accounts(accounts: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts table after a sign-up batch, and the quarantined requests.

    Accepted requests get ``is_active`` true and ids after the largest existing
    id, in request order.  Applying the same batch again adds nothing, since
    every e-mail it accepted now exists.
    """
    checked = validate_account_requests(accounts, signups)
    accepted = checked.filter(F.col("valido"))
    rejected = checked.filter(~F.col("valido")).select(
        "pedido_id", "recebido_em", "canal", "nome", "email", "motivo"
    )
    top = accounts.agg(F.max("id").alias("m")).first()
    start = int(top["m"]) if top and top["m"] is not None else 0
    numbered = number_in_order(
        accepted.select("pedido_id", "recebido_em", "nome", "email", password_hash(F.col("email"), F.col("senha")).alias("senha_hash")),
        [F.asc("recebido_em"), F.asc("pedido_id")],
        start,
    )
    new_rows = numbered.select(
        "id",
        "nome",
        "email",
        "senha_hash",
        F.lit(True).alias("is_active"),
    )
    return accounts.select(*ACCOUNT_COLUMNS).unionByName(new_rows), rejected


def insert_new_emails(accounts: DataFrame, signups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Requests whose e-mail no account has, first request per e-mail winning.

    No other rule applies.  Returns ``(inserted, rejected)``.
    """
    inserted, rejected = insert_if_absent(
        accounts, unique_requests(signups), "email", REQUEST_ORDER, "pedido_id"
    )
    return inserted.select("pedido_id", "nome", "email"), rejected


def erase_accounts(accounts: DataFrame, erasures: DataFrame) -> DataFrame:
    """Accounts not named by any erasure request."""
    return erase_by_key(accounts, erasures, "email").select(*ACCOUNT_COLUMNS)


def lookup_accounts(accounts: DataFrame, keys: DataFrame) -> DataFrame:
    """Accounts whose e-mail is among ``keys``."""
    return lookup_by_key(accounts, keys, "email").select(*ACCOUNT_COLUMNS)


def erasure_leftovers(accounts: DataFrame, signups: DataFrame, erasures: DataFrame) -> DataFrame:
    """Accounts and sign-up requests that still name a person who asked for erasure.

    Erasure compares e-mails as exact text and touches accounts only.  Here they
    match without outer white space and case.  An account counts when erasure
    leaves it; a sign-up counts when an erasure was requested at the same time
    or later.  ``exclusao`` is the smallest request id that makes the record a
    leftover.  Days are settled one by one, so a person with very many requests
    is spread over tasks.
    """
    key, day = F.lower(trim_text("email")), F.to_date("recebido_em")
    named = F.col("key") != ""
    asked = erasures.select(key.alias("key"), day.alias("day"), "recebido_em", F.col("pedido_id").alias("exclusao")).filter(named)

    left = erase_accounts(accounts, erasures).select("id", "email", key.alias("key")).filter(named)
    from_accounts = left.join(asked.groupBy("key").agg(F.min("exclusao").alias("exclusao")), "key")

    made = unique_requests(signups).select(F.col("pedido_id").alias("id"), "email", key.alias("key"), day.alias("day"), "recebido_em").filter(named)
    made = made.join(asked.select("key").distinct(), "key", "left_semi")
    events = made.unionByName(asked, allowMissingColumns=True)
    later_that_day = Window.partitionBy("key", "day").orderBy(F.desc("recebido_em")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    later_days = Window.partitionBy("key").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("key", "day").agg(F.min("exclusao").alias("least")).withColumn("after", F.min("least").over(later_days))
    same_day = events.withColumn("exclusao", F.min("exclusao").over(later_that_day)).filter(F.col("id").isNotNull())
    from_signups = same_day.join(days, ["key", "day"]).withColumn("exclusao", F.least("exclusao", "after")).filter(F.col("exclusao").isNotNull())

    columns = ["id", "email", "exclusao"]
    return from_accounts.select(F.lit("usuarios").alias("origem"), *columns).unionByName(from_signups.select(F.lit("cadastros").alias("origem"), *columns))
