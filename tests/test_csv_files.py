"""Records read by many tasks against the csv module, on files made up for the test."""

import csv
import io
import os
import random

import pytest

from quillgrid.sources.csv_files import csv_records, read_csv_records

HEADER = ["Id", "review/text", "last, one"]
FIELDS = ["", "a", "b c", 'say "hi"', '"', "x,y", "two\nlines", "\n", 'q"\n"\n', "cr\r\nlf", " spaced ", "é ", "\r", "long " * 30, "a\n\n\nb"]


def file_of(rows):
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator="\n").writerows([HEADER, *rows])
    return out.getvalue()


@pytest.fixture()
def small_parts(spark):
    """Split files into parts of 64 bytes."""
    names = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "1", "spark.sql.files.minPartitionNum": "1"}
    old = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in old.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.mark.parametrize("seed", range(3))
def test_same_records_as_a_reader_of_whole_files(spark, tmp_out, small_parts, seed):
    rng = random.Random(seed)
    folder = os.path.join(tmp_out, "in")
    os.mkdir(folder)
    expected = []
    for number in range(2):
        rows = [[f"{number}-{i}", rng.choice(FIELDS), rng.choice(FIELDS)] for i in range(60)]
        rows.append(["long", "line\n" * 100, ""])  # longer than several parts
        with open(os.path.join(folder, f"{number}.csv"), "w", newline="", encoding="utf-8") as file:
            file.write(file_of(rows))
        expected += [tuple(field or None for field in row) for row in rows]
    assert spark.read.option("lineSep", "\n").text(folder).rdd.getNumPartitions() > 20
    found = read_csv_records(spark, folder, os.path.join(tmp_out, "bad"))
    assert found.columns == HEADER
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert spark.read.parquet(os.path.join(tmp_out, "bad")).count() == 0


def test_unfit_records_and_windows_line_ends(spark, tmp_out):
    path = os.path.join(tmp_out, "x.csv")
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write('a,b\r\n1,"x\r\ny"\r\n\r\n1,2,3\r\nonly\r\n2,')
    assert [tuple(r) for r in read_csv_records(spark, path, os.path.join(tmp_out, "bad")).collect()] == [("1", "x\r\ny"), ("2", None)]
    assert {r.record for r in spark.read.parquet(os.path.join(tmp_out, "bad")).collect()} == {"1,2,3", "only"}
    assert [r.record for r in csv_records(spark, path).where("is_header").collect()] == ["a,b"]
