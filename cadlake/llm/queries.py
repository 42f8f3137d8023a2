"""Ready-made jobs over the tables of a snapshot folder: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadlake.llm import exact_dedup, html_text, mixing, packing, personal_data, quality, secrets, simhash, sketches, substring_dedup, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another's text, white space aside, and which row stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half epochs takes from each document."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints differ in at most four bits, directly or over others."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxic_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, learnt from the labelled ones."""
    docs = _table(spark, folder, "documents")
    return toxicity.severity(docs, toxicity.fit_severity(docs, _table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier in the corpus."""
    left = substring_dedup.remove_repeats(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike a document is to an edited copy of itself and to the next document."""
    done = sketches.compare_with_next(_table(spark, folder, "documents"))
    return done.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"),
        sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketches.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketches.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        sketches.containment(F.col("sketch"), F.col("edited_sketch")).alias("kept_share"),
        sketches.distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.main_texts(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold personal data, and terms that give it away."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return personal_data.digest(found, ["email", "ip", "card", "phone"])


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold credentials, copied examples told from live-looking ones."""
    return secrets.digest(secrets.find_secrets(_table(spark, folder, "documents"), owner="source"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be good; a fifth of the labels is held out to judge the model by."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.fit_quality(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = quality.quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
