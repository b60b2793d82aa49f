"""Landing-file ingest against equivalent SQL, plus hand-made edge lines."""

from __future__ import annotations

import datetime as dt

from tests.conftest import duck, rows_of
from vinsift.plans import ingest as I
from vinsift.sources import uploads as U


def _sql(input_dir, sql):
    con = duck(input_dir)
    return sorted((tuple(r) for r in con.execute(sql).fetchall()), key=repr)


def test_ingest_matches_sql(spark, odd):
    got = rows_of(I.ingest_uploads(spark, odd))
    assert got == _sql(odd, U.INGEST_UPLOADS_SQL)


def test_quarantine_matches_sql(spark, odd):
    got = rows_of(I.upload_quarantine(spark, odd))
    assert got == _sql(odd, U.UPLOAD_QUARANTINE_SQL)


def test_edge_lines(spark):
    t = dt.datetime(2025, 1, 1)
    lines = [  # made-up landing lines for the test
        ("f1.csv", 1, "﻿make,vin,year,model,body", t),
        ("f1.csv", 2, 'Audi,"WAU,1",2014.0,"A ""5""",Coupe\r', t),
        ("f1.csv", 3, "Audi,WAU2,NA,  A5 ,", t),
        ("f1.csv", 4, "Audi,WAU3,20x4,A5,Coupe", t),
        ("f1.csv", 5, 'Audi,"WAU4,2014,A5,Coupe', t),
        ("f1.csv", 6, "Audi,WAU5,2014,A5", t),
        ("f1.csv", 7, "", t),
        ("f1.csv", 8, 'Audi,"WAU6"x,2014,A5,Coupe', t),
        ("f1.csv", 2, 'Audi,"WAU,1",2014.0,"A ""5""",Coupe\r', t),
        ("f0.csv", 1, "vin,make,model,year,body", t),
        ("f0.csv", 2, 'a"b,,"",null,#N/A', t),
    ]
    raw = spark.createDataFrame(lines, "file_name string, line_no int, line string, arrived_at timestamp")
    typed, quarantine = U.split_uploads(raw)
    got = {(r.file_name, r.line_no): r for r in U.with_row_ids(typed).collect()}
    assert set(got) == {("f1.csv", 2), ("f1.csv", 3), ("f0.csv", 2)}
    r = got[("f1.csv", 2)]
    assert (r.vin, r.make, r.model, r.year, r.body) == ("WAU,1", "Audi", 'A "5"', 2014, "Coupe")
    r = got[("f1.csv", 3)]
    assert (r.vin, r.model, r.year, r.body) == ("WAU2", "  A5 ", None, None)
    r = got[("f0.csv", 2)]
    assert (r.vin, r.make, r.model, r.year, r.body) == ('a"b', None, None, None, None)
    assert got[("f0.csv", 2)].row_id < got[("f1.csv", 2)].row_id < got[("f1.csv", 3)].row_id
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {("f1.csv", 4): "bad_year", ("f1.csv", 5): "bad_quoting",
                       ("f1.csv", 6): "field_count", ("f1.csv", 8): "bad_quoting"}
