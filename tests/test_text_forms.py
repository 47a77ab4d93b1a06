"""Names with marks outside the Latin blocks and numbers of many digits."""

from __future__ import annotations

from pyspark.sql import functions as F

from pampaclima.functions.columns import fold_names, parse_decimal, slug_crops


def test_every_marked_letter_folds_to_its_base(spark):
    row = spark.sql("select 'Ñemitỹ' as t").select(fold_names("t"), slug_crops("t")).first()
    assert tuple(row) == ("NEMITY", "nemity")


def test_long_numbers_parse_up_to_the_range_of_a_double(spark):
    df = spark.createDataFrame([("1" + "0" * 305,), ("9" * 400,), ("-12.5",)], "t string")
    assert [r[0] for r in df.select(parse_decimal(F.col("t"))).collect()] == [1e305, None, -12.5]
