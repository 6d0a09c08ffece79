"""Reading real files: every line with its number, however the files are cut into ranges.  All files are made up."""

from __future__ import annotations

import os

import pytest

from resultflow.operators import reshape
from resultflow.session import local_path, new_work_dir
from resultflow.sources import csv_files
from resultflow.sources.csv_files import CsvFiles
from resultflow.sources.folder import ResultFolder

FILES = {
    "1y_base_results_rollinghorizon.csv": b"Time;A_B.c;A_C.c\n0;1;2\n3600;3;4\n7200;5;5",
    "_6m_S\xc3\xbcd+%20 x_results_rollinghorizon.csv".encode("latin-1").decode(): "Time;Ü_B.c\r\n0;1\n".encode(),
    ".hidden.csv": b"a\n",
    "empty.csv": b"",
    "blank.csv": b"\n\n \n\n",
    "newline.csv": b"\n",
    "1y_base_results_PLAN.csv": b'Model;Indicator;Value\nA_B;Cost;1\n"A;B";"x";2\n',
    "broken.csv": b"caf\xe9;1\nok\n",
    "long.csv": b"x" * 1000 + b"\n" + b"".join(b"%d;\n" % i for i in range(300)) + b"end",
    "notes.log": b"not read\n",
    "UPPER.CSV": b"not read\n",
}


@pytest.fixture(scope="module")
def folder(spark):
    path = f"{new_work_dir(spark, 'csv')}/data"
    os.makedirs(f"{local_path(path)}/archive")
    for name, content in {**FILES, "archive/old.csv": b"not read\n"}.items():
        with open(f"{local_path(path)}/{name}", "wb") as file:
            file.write(content)
    return path


def expected():
    out = set()
    for name, content in FILES.items():
        if name.endswith(".csv") and content:
            lines = content.decode("utf-8", "replace").split("\n")
            out |= {(name, i, line) for i, line in enumerate(lines[:-1] if content.endswith(b"\n") else lines, 1)}
    return out


@pytest.mark.parametrize("range_bytes", [csv_files.RANGE_BYTES, 13, 1001])
def test_lines_and_numbers_in_any_ranges(spark, folder, range_bytes):
    files = CsvFiles(spark, folder, range_bytes)
    rows = files.lines.join(files.listing, "file_id").select("path", "line_no", "line").collect()
    assert len(rows) == len(expected())
    assert {(r["path"].removeprefix("data/"), r["line_no"], r["line"]) for r in rows} == expected()


def test_chunks_smaller_than_lines(folder):
    read = lambda size: [line for lines in csv_files._lines_of_range(file, 0, size, size) for line in lines]
    store, root = csv_files.open_store(folder)
    with pytest.MonkeyPatch.context() as patch, store.open_input_file(f"{root}/long.csv") as file:
        patch.setattr(csv_files, "CHUNK_BYTES", 3)
        assert b"\n".join(read(file.size())) == FILES["long.csv"]


def test_listing_and_loading(spark, folder):
    files = CsvFiles(spark, folder)
    assert {r["path"]: r["size_bytes"] for r in files.listing.collect()} == {
        f"data/{name}": len(content) for name, content in FILES.items() if name.endswith(".csv")}
    read = ResultFolder(files.listing, files.lines)
    rows = reshape.timeseries_to_long(read).collect()
    assert sorted((r["duration"], r["component"], r["zone"], r["value"]) for r in rows) == sorted(
        [("1y", "A", "B", v) for v in (1.0, 3.0, 5.0)] + [("1y", "A", "C", v) for v in (2.0, 4.0, 5.0)] + [("", "Ü", "B", 1.0)])
    assert [(r["component"], r["indicator"]) for r in reshape.plans_to_rows(read).orderBy("value").collect()] == [("A", "Cost"), ("A;B", "x")]


def test_folder_without_files(spark):
    path = new_work_dir(spark, "no-csv")
    os.makedirs(local_path(path))
    files = CsvFiles(spark, path)
    assert files.listing.count() == 0 and files.lines.count() == 0
