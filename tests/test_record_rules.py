"""Record and figure rules on small inputs made up for the test."""

import io
import zipfile

from pyspark.sql import functions as F

from cadlake.functions.formatting import format_brl, format_money_display
from cadlake.operators.ranking import with_share
from cadlake.sources import archives


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def _files(spark, rows):
    return spark.createDataFrame(rows, "caminho string, conteudo binary")


def test_lone_cr_is_text_and_a_blank_line_is_a_record(spark):
    data = b'"a\rb";"c"\r\n\r\nd;"e\r\nf"\n'
    rows = archives.scan_records(_files(spark, [("x.txt", data)]), archives.PLAIN).orderBy("registro").collect()
    assert [r["campos"] for r in rows] == [["a\rb", "c"], [None], ["d", "e\r\nf"]]


def test_every_matching_nested_member_is_read(spark):
    outer = _zip({f"m/Empresas{k}.zip": _zip({"E.CSV": f"{k};x\n".encode()}) for k in (1, 0)})
    rows = archives.scan_records(_files(spark, [("o.zip", outer)]), archives.NESTED, "m/Empresas*.zip").collect()
    assert [(r["membro"], r["campos"][0]) for r in rows] == [("m/Empresas0.zip", "0"), ("m/Empresas1.zip", "1")]


def test_damaged_member_fails_by_name_and_other_files_are_passed_over(spark):
    good = _zip({"a.csv": b"1;2\n"})
    assert archives.scan_records(_files(spark, [("g.zip", good), ("t.zip", good[:20]), ("z.zip", b"")]), only_archives=True).count() == 1
    damaged = good.replace(b"1;2\n", b"9;9\n")  # stored data no longer matches its checksum
    try:
        archives.scan_records(_files(spark, [("bad.zip", damaged)]), only_archives=True).count()
    except Exception as error:
        assert "bad.zip" in str(error)
    else:
        raise AssertionError("a damaged archive was read")


def test_money_rounds_once_and_shares_keep_their_digits(spark):
    row = spark.range(1).select(format_money_display(F.lit(0.00499999975)).alias("a"), format_brl(F.lit(1234.565)).alias("b")).first()
    assert (row["a"], row["b"]) == ("R$ 0.00", "R$ 1.234,57")
    parts = spark.createDataFrame([(1,), (2,)], "v int").select(F.col("v").cast("decimal(20,2)").alias("v"))
    assert {r["share"] for r in with_share(parts, "v").collect()} == {1 / 3, 2 / 3}
