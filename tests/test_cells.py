"""Reading the cells of many lines at once gives what the column rules give for each."""

import math

import pyarrow as pa
from pyspark.sql import functions as F

from resultflow.functions.cells import Cells, position_sums, read_cells, read_values, text_hashes
from resultflow.functions.text import missing_to_null
from resultflow.functions.values import coerce_double

TEXTS = ["1", "1.", ".5", "-.5", "-", "--1", ".", "1-2", "-1-", "1.2.3", "2026-01-01", "1e5", "1e-05", "1e", "+3", " 4 ", "\t5", "inf", "-Infinity", "+INF",
         "", "nan", "NaN", "None", "-nan", "N/A", "1e999", "9007199254740993", "0x1", "0x1p3", "12,5", "007", "-0", "9" * 30, "0." + "0" * 30 + "1", "é", "1d", "5f",
         "1/", "a longer text than eight bytes", "١", " ", "-1.#IND", "0.1", "123456789.123456789", "9" * 400, "x", "1 2"]


def _batch(lines, **more):
    plain = [None if isinstance(line, list) else line for line in lines]
    cut = ["[" + ", ".join(f'"{cell}"' for cell in line) + "]" if isinstance(line, list) else None for line in lines]
    return pa.RecordBatch.from_pydict({**more, "line": pa.array(plain, pa.string()), "fields": pa.array(cut, pa.string())})


def test_cells_follow_the_column_rules(spark):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(TEXTS)], "i int, text string")
    rows = rows.select("i", missing_to_null(F.col("text")).alias("raw")).select("i", "raw", coerce_double(F.col("raw")).alias("value"))
    expected = [(row["raw"], row["value"]) for row in rows.orderBy("i").collect()]
    for lines in ([";".join(TEXTS)], TEXTS):
        found = pa.Table.from_batches(read_cells([_batch(lines)]))
        raw, value = (sum(found[name].to_pylist(), []) for name in ("raw", "value"))
        assert list(zip(raw, value)) == expected


def test_integers_are_told_by_their_characters():
    cells = Cells.of(pa.array([["1", "-7", "+3", " 4 ", "1.0", "1e3", "inf", "x", "1-2"]]))
    assert cells.is_integer.tolist() == [True] * 4 + [False] * 5


def test_signs_and_points_add_up_to_no_number():
    odd = ["." * 15, "." * 16, "-" + "." * 15, "1" + "." * 14 + "2", "1-", "-1.5-", "a" * 300, "-" * 17]
    cells = Cells.of(pa.array([[*odd, "-1.5", "-15", "1." + "0" * 300]]))
    assert cells.is_number.tolist() == [False] * len(odd) + [True] * 3
    assert cells.is_integer.tolist() == [False] * len(odd) + [False, True, False]


def test_values_come_without_text():
    lines = [";".join(TEXTS), ["1", "b;c"]]
    whole, values = (pa.Table.from_batches(read([_batch(lines)])) for read in (read_cells, read_values))
    assert values.schema.names == ["value"] and values["value"].to_pylist() == whole["value"].to_pylist()


def test_sums_per_file_and_position():
    batch = _batch(["1;a", "0;", ["1.0", "b;c", "x"], "3"], file_id=pa.array([7, 7, 7, 8]))
    found = {}
    for row in pa.Table.from_batches(position_sums([batch])).to_pylist():
        mine = found.setdefault((row["file_id"], row["pos"]), {})
        for name, value in row.items():
            mine[name] = mine.get(name, 0) + value
    counts = {key: [row[name] for name in ("n", "missing", "text", "ints", "zeros", "ones")] for key, row in found.items()}
    assert counts == {(7, 1): [3, 0, 0, 2, 1, 2], (7, 2): [3, 1, 2, 0, 0, 0], (7, 3): [1, 0, 1, 0, 0, 0], (8, 1): [1, 0, 0, 1, 0, 0]}


def test_large_integers_and_longer_texts_differ():
    sums = lambda text, name: next(position_sums([_batch([text], file_id=pa.array([1]))]))[name].to_pylist()
    assert sums("9007199254740992", "h_num_0") == sums("9007199254740993", "h_num_0")
    assert sums("9007199254740992", "h_int_0") != sums("9007199254740993", "h_int_0")
    assert sums("+09007199254740993", "h_int_0") == sums("9007199254740993", "h_int_0")
    texts = ["a" * n for n in range(40)] + ["a" * 8 + "b", "b" + "a" * 8, "a\0", "\0a"]
    assert len(set(text_hashes(pa.array(texts)).tolist())) == len(texts)
    assert math.isinf(Cells.of(pa.array([["1e999"]])).value[0])
