"""Sign-up and erasure requests applied to the accounts table as one stream.

Both request tables are read as file streams.  Each micro-batch appends its
requests to a request log under a folder named by the batch id, so a batch
replayed after a crash rewrites the same folder and the log never holds a
request twice; plain passwords are replaced by their hash before anything is
written.  Structured Streaming's checkpoint records which input files each
batch consumed, so a restarted query resumes without losing or repeating
files.

The accounts table is a function of the original accounts and the set of
logged requests, not of their arrival order, so late rows simply take their
place in request-time order (``recebido_em``, a sign-up before an erasure at
the same instant, then ``pedido_id``).  Per e-mail, only the last erasure and
the first valid sign-up after it matter:

* with an erasure, the account afterwards is the one the first valid sign-up
  after the last erasure creates (none if there is none);
* without one, an original account stays, else the first valid sign-up
  creates it.

Both facts are ``max_by`` / ``min_by`` aggregates, combined map-side, so an
e-mail with a very large number of requests never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadlake.plans.accounts import ACCOUNT_COLUMNS, MIN_PASSWORD_LENGTH, password_hash
from cadlake.session import staged

SIGNUP, ERASURE = "cadastro", "exclusao"
EVENT_COLUMNS = ["tipo", "pedido_id", "recebido_em", "email", "nome", "valido", "senha_hash"]


def signup_events(signups: DataFrame) -> DataFrame:
    """Sign-up requests as events; the password survives only as its hash."""
    valid = (
        F.col("nome").isNotNull()
        & F.col("email").isNotNull()
        & F.col("senha").isNotNull()
        & (F.char_length("senha") >= F.lit(MIN_PASSWORD_LENGTH))
    )
    return signups.select(
        F.lit(SIGNUP).alias("tipo"),
        "pedido_id",
        F.col("recebido_em").cast("timestamp_ntz").alias("recebido_em"),
        "email",
        "nome",
        F.coalesce(valid, F.lit(False)).alias("valido"),
        password_hash(F.col("email"), F.col("senha")).alias("senha_hash"),
    )


def erasure_events(erasures: DataFrame) -> DataFrame:
    """Erasure requests as events."""
    return erasures.select(
        F.lit(ERASURE).alias("tipo"),
        "pedido_id",
        F.col("recebido_em").cast("timestamp_ntz").alias("recebido_em"),
        "email",
        F.lit(None).cast("string").alias("nome"),
        F.lit(True).alias("valido"),
        F.lit(None).cast("string").alias("senha_hash"),
    )


def start_request_stream(
    spark: SparkSession,
    signup_dir: str,
    erasure_dir: str,
    log_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stream both request folders into the request log; returns the running query."""
    def stream(path: str) -> DataFrame:
        schema = spark.read.parquet(path).schema
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        return reader.parquet(path)

    events = signup_events(stream(signup_dir)).unionByName(erasure_events(stream(erasure_dir)))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_dir}/lote={batch_id}")

    writer = events.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _order_key() -> F.Column:
    rank = F.when(F.col("tipo") == F.lit(SIGNUP), F.lit(0)).otherwise(F.lit(1))
    return F.struct(F.col("recebido_em"), rank.alias("r"), F.col("pedido_id"))


def accounts_from_requests(accounts: DataFrame, events: DataFrame) -> DataFrame:
    """The accounts after applying every logged request once, in request-time order.

    New accounts get ids above every original id (the largest original id
    plus the sign-up's ``pedido_id``), so ids stay unique across reruns.
    """
    ev = events.dropDuplicates(["tipo", "pedido_id"]).filter(F.col("email").isNotNull())
    ev = ev.withColumn("_k", _order_key())
    # One row per e-mail, written so that the joins below can split an e-mail with very many sign-ups.
    last_erasure = staged(ev.filter(F.col("tipo") == ERASURE).groupBy("email").agg(F.max("_k").alias("_last_del")), "last-erasures")
    originals = accounts.select(*ACCOUNT_COLUMNS)
    signups = ev.filter((F.col("tipo") == SIGNUP) & F.col("valido")).join(last_erasure, "email", "left")
    after_erasure = signups.filter(F.col("_last_del").isNotNull() & (F.col("_k") > F.col("_last_del")))
    no_erasure = signups.filter(F.col("_last_del").isNull()).join(
        originals.select("email"), "email", "left_anti"
    )
    candidates = after_erasure.unionByName(no_erasure)
    first = candidates.groupBy("email").agg(
        F.min_by(F.struct("pedido_id", "nome", "senha_hash"), F.col("_k")).alias("_w")
    )
    top = accounts.agg(F.max("id").alias("m")).first()
    base = int(top["m"]) if top and top["m"] is not None else 0
    created = first.select(
        (F.lit(base) + F.col("_w.pedido_id")).cast("long").alias("id"),
        F.col("_w.nome").alias("nome"),
        "email",
        F.col("_w.senha_hash").alias("senha_hash"),
        F.lit(True).alias("is_active"),
    )
    kept = originals.join(last_erasure.select("email"), "email", "left_anti").select(*ACCOUNT_COLUMNS)
    return kept.unionByName(created)


def read_request_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every request the stream has logged so far."""
    return spark.read.parquet(log_dir).select(*EVENT_COLUMNS)
