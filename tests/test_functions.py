"""Column functions: phone standardisation, email domains, missing-value words.

The phone numbers and addresses below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimslake.functions.columns import lowercase_columns, nullify_sentinels, underscore_columns
from claimslake.functions.text import INVALID_EMAIL, email_domain, is_missing_word, standardize_phone

PHONES = [
    ("+91 98765-43210", "9876543210"),
    ("(022) 2345-6789", "02223456789"),
    ("022-23456789, 23456790, 23456791", "02223456789/02223456790/23456791"),
    ("022 23456789 022 23456790", "02223456789/02223456790"),
    ("919876543210", "91987654321/0"),
    ("1,44444444,55555555,6", "1/02244444444/55555555/6"),
    ("9876543210", "9876543210"),
    (None, None),
]


def test_standardize_phone_examples(spark):
    df = spark.createDataFrame(PHONES, "phone string, expected string")
    got = df.select(standardize_phone("phone").alias("std"), "expected").collect()
    assert [r.std for r in got] == [r.expected for r in got]


EMAILS = [
    ("user@example.com", "example.com"),
    ("a@b@c.com", "b"),
    ("x@café.in", "café.in"),
    ("user@", INVALID_EMAIL),
    ("no-at-sign.example", INVALID_EMAIL),
    ("x at y.example", INVALID_EMAIL),
    ("Person@Example.COM", "Example.COM"),
    ("first@@second.example", "second.example"),
    ("n/a", INVALID_EMAIL),
    (None, INVALID_EMAIL),
]


@pytest.mark.parametrize("email, expected", EMAILS)
def test_email_domain(spark, email, expected):
    df = spark.createDataFrame([(email,)], "e string")
    assert df.select(email_domain("e")).first()[0] == expected


def test_missing_words_trim_and_case(spark):
    cells = [(" NA\t",), ("Null",), ("\n?\n",), ("n/a",), ("na.",), ("none",), ("",), (None,)]
    df = spark.createDataFrame(cells, "c string")
    got = [r[0] for r in df.select(is_missing_word(F.col("c"))).collect()]
    assert got == [True, True, True, True, False, False, False, None]


def test_nullify_sentinels_touches_text_columns_only(spark):
    df = spark.createDataFrame([("?", 1, "x"), ("a", 2, "?"), ("? ", 3, None)], "a string, n int, b string")
    out = nullify_sentinels(df, "?").collect()
    assert [tuple(r) for r in out] == [(None, 1, "x"), ("a", 2, None), ("? ", 3, None)]


def test_renames_are_idempotent(spark):
    df = spark.createDataFrame([(1, 2)], "`Claim Number` int, `Policy_ID` int")
    once = lowercase_columns(underscore_columns(df))
    assert once.columns == ["claim_number", "policy_id"]
    assert lowercase_columns(underscore_columns(once)).columns == once.columns


def test_dedup_and_sentinels_are_idempotent(spark):
    from claimslake.operators.dedup import drop_duplicate_rows

    df = spark.createDataFrame([("?", 1), ("?", 1), ("a", None), ("a", None), (None, 2)], "a string, n int")
    once = nullify_sentinels(drop_duplicate_rows(df), "?")
    twice = nullify_sentinels(drop_duplicate_rows(once), "?")
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    assert once.count() == 3
