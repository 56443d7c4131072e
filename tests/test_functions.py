"""Column expressions: missing tokens, strict casts, truncation and text folding."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starcube.functions import (
    MISSING_TOKENS,
    fold_text,
    fold_text_value,
    is_missing,
    null_if_missing,
    strict_cast,
    strict_to_date,
    truncate_to_long,
)


def test_every_token_is_missing_and_nothing_else(spark):
    texts = [*MISSING_TOKENS, "na", " NA", "NA ", "0", "Nan", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: (r["m"], r["v"]) for r in df.select("t", is_missing("t").alias("m"), null_if_missing("t").alias("v")).collect()}
    for t in MISSING_TOKENS:
        assert got[t] == (True, None)
    for t in ("na", " NA", "NA ", "0", "Nan"):
        assert got[t] == (False, t)
    assert got[None] == (True, None)
    assert len(MISSING_TOKENS) == 19


def test_truncation_toward_zero_and_exponent_text(spark):
    df = spark.createDataFrame([("50.99",), ("-2.9",), ("1.979701e+06",), ("0.4",), (None,)], "t string")
    got = [r[0] for r in df.select(truncate_to_long(F.col("t").cast("double"))).collect()]
    assert got == [50, -2, 1979701, 0, None]


def test_strict_cast_fails_on_bad_number(spark):
    df = spark.createDataFrame([("12",), ("abc",)], "t string")
    with pytest.raises(PySparkException):
        df.select(strict_cast("t", "double", "t")).collect()


def test_strict_date_fails_on_bad_date(spark):
    ok = spark.createDataFrame([("2016-01-03",), (None,)], "t string")
    assert [str(r[0]) for r in ok.select(strict_to_date("t")).collect()] == ["2016-01-03", "None"]
    bad = spark.createDataFrame([("2016-13-40",)], "t string")
    with pytest.raises(PySparkException):
        bad.select(strict_to_date("t")).collect()


def test_fold_text_ignores_case_and_accents_not_spaces(spark):
    decomposed = "Côte Verte"
    assert fold_text_value("Côte Verte") == fold_text_value(decomposed) == "cote verte"
    assert fold_text_value("Port Alden ") != fold_text_value("port alden")
    df = spark.createDataFrame([("Côte Verte",), (decomposed,), ("PORT ALDEN",), (None,)], "t string")
    got = [r[0] for r in df.select(fold_text("t")).collect()]
    assert got == ["cote verte", "cote verte", "port alden", None]
