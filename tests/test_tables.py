import os

from pyspark.sql import functions as F

from cadlake.layouts import ACCOUNT_SCHEMA
from cadlake.plans.loading import folder_files
from cadlake.sinks import export
from cadlake.sinks import tables as sink
from cadlake.sources.files import arrow_uri


def test_publish_keeps_reader_safe(spark, tmp_dir):
    sink.publish(spark.range(5), tmp_dir, "t")
    live = sink.read_table(spark, tmp_dir, "t")
    old = sink.current_version(tmp_dir, "t")
    sink.publish(live.filter(F.col("id") > 2), tmp_dir, "t")
    assert sink.read_table(spark, tmp_dir, "t").count() == 2
    assert os.path.isdir(old) and sink.drop_version(old) and not os.path.exists(old)
    assert not sink.drop_version(tmp_dir)


def test_empty_result_leaves_table(spark, tmp_dir):
    sink.publish(spark.range(3), tmp_dir, "g")
    path, rows = sink.publish_if_not_empty(spark.range(0), tmp_dir, "g")
    assert (path, rows) == (None, 0)
    assert sink.read_table(spark, tmp_dir, "g").count() == 3


def test_create_if_absent(spark, tmp_dir):
    first = sink.create_if_absent(spark, tmp_dir, "usuarios", ACCOUNT_SCHEMA)
    assert first.count() == 0 and first.schema == ACCOUNT_SCHEMA
    sink.publish(spark.createDataFrame([(1, "n", "e", "h", True)], ACCOUNT_SCHEMA), tmp_dir, "usuarios")
    assert sink.create_if_absent(spark, tmp_dir, "usuarios", ACCOUNT_SCHEMA).count() == 1


def test_csv_export_round_trip(spark, tmp_dir):
    rows = [('a;b "c"', "1.50", " lead", None), ("line\nbreak", "2.00", "x", "y")]
    df = spark.createDataFrame(rows, "razao_social string, capital_social string, setor string, cidade string")
    target = os.path.join(tmp_dir, "out")
    export.write_csv(df, target)
    back = export.read_csv_text(spark, target, df.columns)
    assert sorted(back.collect()) == sorted(df.collect())
    first_lines = {open(os.path.join(target, f), encoding="utf-8").readline() for f in os.listdir(target) if f.endswith(".csv")}
    assert first_lines == {"razao_social;capital_social;setor;cidade\n"}


def test_paths_of_other_stores():
    assert arrow_uri("s3a://bucket/a b/Empresas0.zip") == "s3://bucket/a b/Empresas0.zip"
    assert arrow_uri("hdfs://host:8020/t") == "hdfs://host:8020/t" and arrow_uri("/t") == "/t"


def test_tables_and_listings_by_file_uri(spark, tmp_dir):
    sink.publish(spark.range(3), f"file://{tmp_dir}", "u")
    assert sink.read_table(spark, tmp_dir, "u").count() == 3
    assert sink.read_table(spark, f"file://{tmp_dir}", "u").count() == 3
    open(os.path.join(tmp_dir, "Empresas0.zip"), "wb").close()
    for folder in (tmp_dir, f"file://{tmp_dir}", f"file:{tmp_dir}/"):
        assert [r["caminho"] for r in folder_files(spark, folder).collect()] == [f"{folder.rstrip('/')}/Empresas0.zip"]
