import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from touchline.functions.dates import parse_join_date
from touchline.functions.money import (
    fixed_scale_value,
    fixed_scale_wage,
    is_clean_money_text,
    money_euros,
    money_magnitude,
    money_whole_euros,
    repaired_euros,
    unit_aware_value,
    unit_aware_wage,
)

# text, magnitude, fixed-scale wage, fixed-scale value, unit-aware euros
MONEY = [
    ("€110.5M", 110.5, Decimal(111000), Decimal(111000000), Decimal(110500000)),
    ("€77M", 77.0, Decimal(77000), Decimal(77000000), Decimal(77000000)),
    ("€600K", 600.0, Decimal(600000), Decimal(600000000), Decimal(600000)),
    ("€1,250K", 1250.0, Decimal(1250000), Decimal(1250000000), Decimal(1250000)),
    ("€0.4M", 0.4, Decimal(0), Decimal(0), Decimal(400000)),
    ("€0", 0.0, Decimal(0), Decimal(0), Decimal(0)),
    (" €40K ", 40.0, Decimal(40000), Decimal(40000000), Decimal(40000)),
    ("€5k", None, None, None, None),
    ("€", None, None, None, None),
    ("EUR 2M", None, None, None, None),
    (None, None, None, None, None),
]


def test_money_conversions(spark):
    df = spark.createDataFrame([(m[0],) for m in MONEY], "t string")
    got = df.select(
        "t",
        money_magnitude("t"),
        fixed_scale_wage("t"),
        fixed_scale_value("t"),
        money_whole_euros("t"),
    ).collect()
    assert [tuple(r) for r in got] == MONEY


LONG = ["€123456789012345678901", "€9999999999999999", "€999999999999999M", "€99999999999999999999.5", "€0.4999999999999999999999999", "€-2.5", "€1.0000005M", "€" + "0" * 40 + "7K"]


def test_no_length_of_number_stops_a_conversion(spark):
    df = spark.createDataFrame([(t,) for t in LONG], "t string")
    columns = [money_magnitude("t"), money_whole_euros("t"), unit_aware_wage("t"), unit_aware_value("t"), fixed_scale_value("t"), money_euros("t")]
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert found[0] == (123456789012345678901.0, None, None, None, None, 123456789012345678901.0)
    assert found[1][:4] == (9999999999999999.0, Decimal(9999999999999999), None, Decimal(9999999999999999))
    assert found[2][1:4] == (None, None, None)
    assert found[3][1] is None
    assert [r[1] for r in found[4:]] == [Decimal(0), Decimal(-3), Decimal(1000001), Decimal(7000)]


REPAIRED = [("€600k", 600000), ("EUR 600K", 600000), (" €0.6M ", 600000), ("eur\u00a01,250 k", 1250000), ("7", 7), ("€0.0005K", 1), ("€0.0004999K", 0),
            ("€1.5", 2), ("€", None), ("€-1", None), ("5KK", None), ("€1.M", None), ("1e3", None), ("", None), (None, None), ("9" * 20, 10**20 - 1), ("9" * 20 + ".5", None), ("9" * 18 + "K", None)]


def test_repaired_money(spark):
    df = spark.createDataFrame([(t,) for t, _ in REPAIRED], "t string")
    assert [(r[0], None if r[1] is None else int(r[1])) for r in df.select("t", repaired_euros("t")).collect()] == REPAIRED


def test_money_types(spark):
    df = spark.createDataFrame([("€1M",)], "t string").select(
        fixed_scale_wage("t").alias("w"), fixed_scale_value("t").alias("v"), money_whole_euros("t").alias("e")
    )
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["decimal(15,0)", "decimal(18,0)", "decimal(20,0)"]


def test_unit_aware_euros_as_double(spark):
    df = spark.createDataFrame([("€110.5M",), ("€600K",), ("€7",)], "t string")
    assert [r[0] for r in df.select(money_euros("t")).collect()] == [110500000.0, 600000.0, 7.0]


@pytest.mark.parametrize(
    "text, clean",
    [("€0", True), ("€110.5M", True), ("€40K", True), ("€5k", False), ("€", False), ("€1,250K", False),
     (" €40K ", False), ("EUR 2M", False), ("€1.M", False)],
)
def test_clean_money_text(spark, text, clean):
    assert spark.createDataFrame([(text,)], "t string").select(is_clean_money_text("t")).first()[0] is clean


DATES = [
    ("Jul 1, 2004", dt.date(2004, 7, 1)),
    ("Jul 01, 2004", dt.date(2004, 7, 1)),
    ("Jul 10, 2018", dt.date(2018, 7, 10)),
    ("Feb 30, 2018", None),
    ("2018", None),
    ("13/07/2020", None),
    ("jul 1, 2004", None),
    ("Jul 1, 2004 ", None),
    (None, None),
]


def test_join_dates(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "t string")
    assert [tuple(r) for r in df.select("t", parse_join_date("t")).collect()] == DATES


def test_functions_stay_in_codegen(spark):
    df = spark.range(10).select(F.format_string("€%dK", "id").alias("t"))
    plan = df.select(money_euros("t"), parse_join_date("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
