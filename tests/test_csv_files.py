"""Every value of a table returns unchanged from CSV files."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from stayflow.sources import Tables
from stayflow.sources.csv_files import read_csv_table, write_csv_table
from stayflow.sources.tables import read_table

TEXTS = [None, "", " ", "  two ", "a,b", 'say "hi"', '"', '""', "\\", "\\N", "\\n", "\\-", "a\\\\nb", "one\ntwo\r\nthree\r", "tab\t", "é 我 \U0001f600", "'", "#", "null", "[]", ",", " "]


def test_odd_values(spark, tmp_path):
    schema = "id int, text string, list array<string>, price decimal(12,2), flag boolean, at timestamp_ntz, day date"
    rows = [(i, t, None if i == 1 else [] if i == 2 else [t, t, "x"], Decimal("1.20"), None, dt.datetime(2026, 1, 2, 3, 4, 5, 678901), dt.date(1969, 1, 1))
            for i, t in enumerate(TEXTS)] + [(99, None, None, None, True, None, None)]
    write_csv_table(spark.createDataFrame(rows, schema).repartition(3), str(tmp_path / "t"))
    assert sorted(tuple(r) for r in read_csv_table(spark, str(tmp_path / "t"), schema).collect()) == rows


def test_files_from_elsewhere(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,text,price\n1,,\n2,"",3\n3,"a ""b"", c",\n')
    found = read_csv_table(spark, str(tmp_path / "t.csv"), "id int, text string, price int").collect()
    assert [tuple(r) for r in found] == [(1, None, None), (2, "", 3), (3, 'a "b", c', None)]


@pytest.mark.parametrize("name", ["cottages", "safari_types", "bookings"])
def test_stored_tables(spark, odd, tmp_path, name):
    stored = Tables(spark, odd).read(name)
    write_csv_table(stored, os.path.join(tmp_path, f"{name}.csv"))
    loaded = read_table(spark, str(tmp_path), name, fmt="csv")
    assert loaded.schema.simpleString() == stored.schema.simpleString()
    assert loaded.exceptAll(stored).count() == stored.exceptAll(loaded).count() == 0
