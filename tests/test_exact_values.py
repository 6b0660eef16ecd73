"""Small made-up rows on which rounding, truncation or loose parsing would show."""

from decimal import Decimal

from pyspark.sql import functions as F

from stayflow.functions.guests import contact_name, is_json_object, raw_member
from stayflow.operators.reports import revenue_by_stay_month
from stayflow.sources.conform import surrogate_key


def test_guest_details_are_strict_json(spark):
    good = ['{"name":"A"}', ' {"name":"A", "x":[1]} ']
    bad = ['{"name":5}', '{"name":true}', '{"name":{"a":1}}', '{"name":""}', '{"name":"A"} trailing', "{'name':'A'}",
           '{"name":"A"},{"name":"B"}', '["name"]', '"name"', "", "{", None]
    df = spark.createDataFrame([(x,) for x in good + bad], "t string")
    names = {r.t: r.n for r in df.select("t", contact_name("t").alias("n")).collect()}
    assert {k for k, v in names.items() if v == "A"} == set(good)
    assert df.filter(is_json_object("t")).count() == 6
    assert df.filter(raw_member("t", "name") == "").count() == 1


def test_monthly_parts_of_a_stay_add_up(spark):
    df = spark.sql("""SELECT id cottage_id, 'confirmed' status, cast(amount as decimal(12,2)) total_amount, date'2026-01-30' check_in_date,
                      date_add(date'2026-01-30', days) check_out_date FROM VALUES (1, 100.00, 61), (2, 0.01, 4), (3, 99.99, 33) t(id, amount, days)""")
    sums = {r.cottage_id: r.s for r in revenue_by_stay_month(df).groupBy("cottage_id").agg(F.sum("revenue").alias("s")).collect()}
    assert sums == {1: Decimal("100.00"), 2: Decimal("0.01"), 3: Decimal("99.99")}


def test_numbers_that_fit_stay_as_they_are(spark):
    keys = ["9223372036854775807", "-9223372036854775808", "7", "9999999999999999999", "a1", None]
    out = [r.k for r in spark.createDataFrame([(k,) for k in keys], "id string").select(surrogate_key("id").alias("k")).collect()]
    assert out[:3] == [9223372036854775807, -9223372036854775808, 7] and out[3] != out[4] and out[5] is None
