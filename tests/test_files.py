"""Exports read back exactly: CSV with awkward texts, JSON Lines with
explicit nulls and unescaped text."""

from __future__ import annotations

import glob
import os

from pyspark.sql import types as T

from reelcat.sources import files

SCHEMA = T.StructType([
    T.StructField("movie_id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("score", T.DoubleType()), T.StructField("votes", T.LongType()),
])

# Made-up rows with texts that trip naive CSV handling.
ROWS = [
    ("007", 'A "quoted", title', 9.1, 1234567),
    ("0100", "line one\nline two", None, 0),
    ("3", "  padded  ", 7.0, None),
    ("4", "NA", 0.0, -1),
    ("5", "", 8.5, 5),
    ("6", None, None, None),
    ("7", "肖申克的救赎，希望", 9.7, 3000),
]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "films_csv")
    assert files.export_csv(df, path)
    back = files.read_csv(spark, path, SCHEMA).collect()
    expected = [r if r[1] != "" else (r[0], None, r[2], r[3]) for r in ROWS]
    assert sorted(map(tuple, back), key=repr) == sorted(expected, key=repr)
    with open(glob.glob(os.path.join(path, "part-*"))[0], "rb") as f:
        assert not f.read().startswith(b"\xef\xbb\xbf")


def test_csv_of_no_rows_writes_nothing_and_reads_as_empty(spark, tmp_path):
    path = str(tmp_path / "empty_csv")
    assert not files.export_csv(spark.createDataFrame([], SCHEMA), path)
    assert not os.path.exists(path)
    back = files.read_csv(spark, path, SCHEMA)
    assert back.count() == 0 and back.columns == SCHEMA.names


def test_json_lines_round_trip_with_explicit_nulls(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "films_json")
    files.export_json(df, path)
    back = files.read_json(spark, path, SCHEMA).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(ROWS, key=repr)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(os.path.join(path, "part-*")))
    assert '"title":null' in text and "肖申克的救赎" in text
