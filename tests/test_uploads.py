"""Dealer upload parsing on small uploads built here (made-up lines,
including deliberately broken ones)."""

from __future__ import annotations

import pytest

from tafelwerk.plans import uploads
from tests.helpers import data_folder

SCHEMA = "upload_id long, file_name string, line_no int, line string"
HEADER = "Marke,PS,Preis,Alter,Kategorie,Kilometer"

LINES = [
    (1, "a.csv", 1, HEADER + "\r"),
    (1, "a.csv", 2, "audi,150,12500,5,Mittelalt,80\r"),
    (1, "a.csv", 3, '"mercedes, benz",NA,4350.5,NA,,150\r'),
    (1, "a.csv", 4, "\r"),
    (1, "a.csv", 5, "vw,-90,1000,3,Neuwertig,20\r"),
    (1, "a.csv", 6, "opel,75,ask,12,Alt,120\r"),
    (1, "a.csv", 7, "bmw,120\r"),
    (1, "a.csv", 8, " seat ,100,2000,7,Mittelalt,60\r"),
    (2, "b.csv", 1, HEADER.replace(",", ";")),
    (2, "b.csv", 2, "fiat;60;4350,50;9;Mittelalt;100"),
    (2, "b.csv", 3, "kia;80;3000.5;4;Neuwertig;30"),
    (2, "b.csv", 4, '"ford;focus";90;-5;6;Mittelalt;70'),
]


@pytest.fixture(scope="module")
def folder(spark):
    return data_folder(spark, {"listing_uploads": (LINES, SCHEMA)})


def test_parsed_rows(spark, folder):
    got = {(r["upload_id"], r["line_no"]): r for r in uploads.load_listing_uploads(spark, folder).collect()}
    assert set(got) == {(1, 2), (1, 3), (1, 8), (2, 2)}
    assert got[(1, 3)]["brand"] == "mercedes, benz" and got[(1, 3)]["hp"] is None
    assert got[(1, 3)]["price"] == pytest.approx(4350.5) and got[(1, 3)]["age_class"] is None
    assert got[(2, 2)]["price"] == pytest.approx(4350.5)
    assert got[(1, 8)]["brand"] == "seat"


def test_sum_valid_numbers(spark, folder):
    got = {r["upload_id"]: r for r in uploads.sum_valid_numbers(spark, folder).collect()}
    assert got[1]["n_valid"] == 4 and got[1]["total"] == pytest.approx(12500 + 4350.5 + 1000 + 2000)
    assert got[1]["n_invalid"] == 1 and got[1]["n_short"] == 1
    assert got[2]["n_valid"] == 2 and got[2]["total"] == pytest.approx(4350.5 - 5)
    assert got[2]["n_invalid"] == 1


def test_total_until_invalid(spark, folder):
    got = {r["upload_id"]: r for r in uploads.total_until_invalid(spark, folder).collect()}
    assert got[1]["n_read"] == 3 and got[1]["stopped_at"] == 6
    assert got[1]["total"] == pytest.approx(12500 + 4350.5 + 1000)
    assert got[2]["n_read"] == 1 and got[2]["stopped_at"] == 3
