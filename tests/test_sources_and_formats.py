"""Display formats, CSV export dialect, landed pages and JSON snapshot round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from chalut.functions.dates import same_day_years_before
from chalut.functions.formatting import format_amount, format_day, format_month
from chalut.functions.numbers import safe_int, variation
from chalut.sources.export import export_csv

NNBSP = " "
DASH = "–"


def test_amount_format(spark):
    df = spark.createDataFrame([(1234567.891,), (float("nan"),), (None,), (-0.004,), (-1234.5,), (2.675,)],
                               "x double")
    got = [r[0] for r in df.select(format_amount("x")).collect()]
    assert got == [f"1{NNBSP}234{NNBSP}567,89", DASH, DASH, "0,00", f"-1{NNBSP}234,50", "2,68"]


def test_date_formats(spark):
    df = spark.createDataFrame([(dt.date(2026, 6, 3),), (None,)], "d date")
    got = [tuple(r) for r in df.select(format_day("d"), format_month("d")).collect()]
    assert got == [("03/06/2026", "06/2026"), (DASH, DASH)]


def test_safe_int_and_variation(spark):
    df = spark.createDataFrame([(" 42 ", 4.0, 1.0), ("+7", 1.0, 0.0), ("4\t", None, 2.0),
                                ("2147483648", 2.0, -4.0)], "t string, a double, b double")
    got = [tuple(r) for r in df.select(safe_int("t"), variation(F.col("a"), F.col("b"))).collect()]
    assert got == [(42, 300.0), (7, None), (None, None), (None, 150.0)]


def test_same_day_years_before():
    assert same_day_years_before(dt.date(2024, 2, 29), 1) == dt.date(2023, 2, 28)
    assert same_day_years_before(dt.date(2026, 6, 30), 0) == dt.date(2026, 6, 30)


def test_csv_dialect(spark):
    df = spark.createDataFrame(
        [("C1", 'say "hi"', dt.date(2026, 6, 28), 10000000.0, 3), ("C2", None, None, 2.5, None)],
        "campagne_id string, capitaine_id string, date_debut date, jours_mer double, duree_jours int")
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "trips.csv")
    export_csv(df.orderBy("campagne_id"), out)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    text = open(files[0], "rb").read().decode("utf-8")
    assert text == ('"campagne_id";"capitaine_id";"date_debut";"jours_mer";"duree_jours"\r\n'
                    '"C1";"say ""hi""";"2026-06-28";"10000000";"3"\r\n'
                    '"C2";"";"";"2.5";""\r\n')
