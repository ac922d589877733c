"""Tests for reading and merging price files. The malformed files are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from marketflow.sources.typed_csv import read_typed_csv

FILES = {
    "plain.csv": 'Date,Close,Note\n2008-01-03,20,\n\n2008-01-02,10,5\n2008-02-30,11,5\n2008-01-07,"1,234.5",5\n',
    "re ordered+50%.csv": "﻿Close,Symbol,Date\r\n30,ABC,2008-01-04,surplus\r\n40\r\nNaN,ABC,2008-01-08",
    "empty.csv": "",
    "header.csv": "Date,Close\n",
    "other.txt": "Date,Close\n2008-01-09,99\n",
}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, text in FILES.items():
        (landing_dir / name).write_bytes(text.encode())
    return str(landing_dir)


def test_column_types_are_declared_or_inferred_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'n,x,X,a.b,line_no,n,\n1,2,2024-01-02,"q""",soon,oops,unnamed\n\n 3 ,,\n'
    )
    (tmp_path / "_b.csv").write_text("x,line_no\n1e3,2024-05-06,surplus\n")
    (tmp_path / "c.csv").write_text("n,x,X,a.b,line_no,unused\n")
    (tmp_path / "d.csv").write_text("")
    table = read_typed_csv(
        spark, str(tmp_path), {"line_no": "date", "absent": "double"}
    )
    expected_types = ["bigint", "double", "date", "string", "date", "bigint", "double"]
    assert table.rows.dtypes[3:] == list(
        zip(["n", "x", "X", "a.b", "line_no", "unused", "absent"], expected_types)
    )
    assert sorted(map(tuple, table.rows.collect())) == [
        ("_b.csv", 2, [], None, 1000, None, None, date(2024, 5, 6), None, None),
        ("a.csv", 2, ["line_no"], 1, 2, date(2024, 1, 2), 'q"', None, None, None),
        ("a.csv", 4, [], 3, None, None, None, None, None, None),
    ]
    assert table.fields().count() == 8
