"""Tests for CSV field splitting and type casting. The malformed numbers are synthetic."""

import random
import re
from fractions import Fraction
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, ShortType

from hitparade.functions.csv_fields import (
    is_bigint,
    split_fields,
    typed_value,
    whole_number,
)
from tests.awkward import format_csv_record


def evaluate(table, column_fn, texts):
    df = table("text string", [(text,) for text in texts])
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_split_fields_round_trips_well_formed_records(table):
    rng = random.Random(0)
    fields_by_record = {}
    for _ in range(5000):
        fields = [
            "".join(rng.choices('"",,\n\r\\ a#é', k=rng.randrange(5)))
            for _ in range(rng.randint(1, 5))
        ]
        fields_by_record[format_csv_record(fields, quote_all=rng.random() < 0.3)] = (
            fields
        )
    assert evaluate(table, split_fields, fields_by_record) == fields_by_record


def test_split_fields_does_not_truncate_long_fields(table):
    fields = ['ab"c,' * 200_000, "end"]
    assert list(
        evaluate(table, split_fields, [format_csv_record(fields)]).values()
    ) == [fields]


def test_whole_number_parses_without_precision_loss(table):
    expected = {
        "12": 12,
        " +12 ": 12,
        "12.0": 12,
        "-0.0": 0,
        "1.2e6": 1_200_000,
        "1200E-2": 12,
        "0e999999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.223372036854775807e18": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "0." + "0" * 50 + "7e51": 7,
    } | dict.fromkeys(
        [
            "9223372036854775808",
            "1." + "0" * 50 + "1",
            "1e-999999999",
            "1e2147483647",
            "1234.5",
            "12,345",
            "12\n",
            "\t12",
            "3D",
            "1f",
            "0x10",
            "١٢",
            "inf",
            ".",
            " ",
            None,
        ]
    )
    assert evaluate(table, whole_number, expected) == expected


def test_whole_number_matches_exact_arithmetic_on_random_input(table):
    def reference_parse(text):
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text):
            return None
        value = Fraction(text)
        return int(value) if value.denominator == 1 and abs(value) < 2**63 else None

    rng = random.Random(0)
    texts = {
        "".join(rng.choices("00112.e-+ ", k=rng.randint(1, 6))) for _ in range(20_000)
    }
    assert evaluate(table, whole_number, texts) == {
        text: reference_parse(text) for text in texts
    }


def test_is_bigint_accepts_only_64_bit_integer_literals(table):
    expected = {
        " -5 ": True,
        "007": True,
        "12.0": False,
        "1e3": False,
        str(2**63): False,
    }
    assert evaluate(table, is_bigint, expected) == expected


def test_typed_value_returns_null_for_invalid_casts(table):
    cases = {
        BooleanType(): {
            "tRuE": True,
            "FALSE": False,
            "yes": None,
            "1": None,
            " true": None,
        },
        DoubleType(): {" 1.5e1 ": 15.0, "3D": None, "1f": None, "NaN": None},
        ShortType(): {"12.0": 12, "70000": None},
        DateType(): {"soon": None},
    }
    for data_type, expected in cases.items():
        assert (
            evaluate(table, partial(typed_value, data_type=data_type), expected)
            == expected
        )
