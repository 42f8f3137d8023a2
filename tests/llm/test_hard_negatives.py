"""Hard negatives against a comparison of all rows, on small vectors made up for the tests."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadlake.llm import hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, place string, score int, part int, path string, d0 int"


def _by_definition(rows, positives=5, negatives=5):
    """Every anchor (ids divisible by 4) against every row."""
    usable = {}
    for i, v, label in rows:
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            usable[i] = ([math.floor(256 * float(np.float32(x))) for x in v], label)
    out = []
    for a, (v, label) in usable.items():
        if a % 4:
            continue
        scored = sorted((-sum(map(int.__mul__, v, w)), i, other) for i, (w, other) in usable.items() if i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 80 * -minus <= 100 * -s[0] <= 100 * -minus]
            out += [(a, p, rank, n, -minus, -score) for rank, (score, n, _) in enumerate(near[:negatives], 1)]
    return sorted(out)


def _clustered(rng, number, size=12):
    middles = rng.normal(size=(6, size))
    found = middles[rng.integers(0, 6, number)] + rng.normal(size=(number, size)) * 0.4
    return found / np.linalg.norm(found, axis=1, keepdims=True)


@pytest.fixture()
def small_blocks(monkeypatch):
    for name, value in {"BLOCK_ROWS": 16, "FILE_ROWS": 150, "GROUP_ROWS": 8}.items():
        monkeypatch.setattr(hard_negatives, name, value)


def test_equals_comparing_all_rows(spark, small_blocks):
    rng = np.random.default_rng(4)
    rows = [(k, [float(x) for x in v], int(rng.integers(0, 4))) for k, v in enumerate(_clustered(rng, 320))]
    rows += [(k, rows[3][1], k % 3) for k in range(400, 480)]  # one vector held by a fifth of all rows
    rows += [(500, None, 1), (504, [0.5, None] * 6, 1), (508, [0.5, math.nan] * 6, 1), (512, [math.inf] * 12, 1), (516, rows[8][1], None), (520, [0.5, -0.25], 2), (524, [], 1), (None, rows[8][1], 1)]
    repeated = rows + [rows[4], rows[5], rows[350]]
    table = spark.createDataFrame([(*r, "x", 1, 2, "y", 3) for r in repeated], COLUMNS).repartition(5)
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 4 == 0).collect()
    assert sorted(map(tuple, got)) == _by_definition(rows)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], COLUMNS)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(one, F.lit(False)).collect() == []
    assert hard_negatives.hard_negatives(one, F.lit(True)).collect() == []


def test_blocks_out_of_reach_are_not_read(tmp_path):
    """Two far clusters in curve order: an anchor's windows need only the blocks of its own side."""
    rng = np.random.default_rng(1)
    sides = np.concatenate([np.full((200, 4), 100), np.full((200, 4), -100)]) + rng.integers(-5, 6, (400, 4))
    table = pa.table({"vec_id": range(400), "label": [0] * 400, **{f"d{k}": sides[:, k] for k in range(4)}})
    pq.write_table(table, tmp_path / "vectors.parquet", row_group_size=20)
    anchor = table.slice(7, 1).append_column("low", pa.array([[1]])).append_column("high", pa.array([[1 << 40]]))
    found, read = hard_negatives.search_file(anchor, pq.ParquetFile(tmp_path / "vectors.parquet"), 4, True, 5)
    want = sorted((-int(sides[7] @ sides[k]), k) for k in range(400) if k != 7)[:5]
    assert list(zip((-found[3]).tolist(), found[2].tolist())) == want
    assert read <= 10


def test_curve_visits_neighbouring_cells():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(hard_negatives.curve_position(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()
