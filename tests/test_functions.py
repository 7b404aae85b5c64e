"""Column expressions: rounding, month rules, paths, tokens, coordinates and sampling."""

from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incidentlake.functions import (
    file_kind,
    file_name_of,
    folder_of,
    is_calendar_month,
    is_folder_month,
    keyed_hash32,
    normal_form,
    null_if_missing,
    percent_half_up,
    to_coordinate,
)


def _one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first().r


def test_percent_rounds_half_up_on_the_exact_fraction(spark):
    df = spark.createDataFrame([(23, 4000), (1, 3), (2, 3), (1, 8), (0, 5), (5, 0)], "c long, t long")
    got = [r.p for r in df.select(percent_half_up("c", "t").alias("p")).collect()]
    assert got == [0.58, 33.33, 66.67, 12.5, 0.0, None]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=20))
def test_percent_matches_exact_arithmetic(spark, pairs):
    pairs = [(min(c, t), t) for c, t in pairs]
    df = spark.createDataFrame(pairs, "c long, t long")
    got = [r.p for r in df.select(percent_half_up("c", "t").alias("p")).collect()]
    want = [float((Fraction(100 * c, t) * 100 + Fraction(1, 2)).__floor__()) / 100 for c, t in pairs]
    assert got == want


@pytest.mark.parametrize(
    "value, ok",
    [("2020-01", True), ("2023-99", True), ("2019-01", False), ("2024-01", False), ("2020-01\n", False),
     ("2021-3", False), ("2021_03", False), (None, False)],
)
def test_folder_month_rule(spark, value, ok):
    assert _one(spark, is_folder_month, value) is ok


@pytest.mark.parametrize("value, ok", [("2019-01", True), ("2024-12", True), ("2023-99", False), ("2023-00", False)])
def test_calendar_month(spark, value, ok):
    assert _one(spark, is_calendar_month, value) is ok


@pytest.mark.parametrize(
    "path, folder, name, kind",
    [
        ("2021-03/2021-03-x-street.csv", "2021-03", "2021-03-x-street.csv", "street"),
        ("2021-03/2021-03-x-outcomes.csv", "2021-03", "2021-03-x-outcomes.csv", "outcomes"),
        ("README.txt", None, "README.txt", "street"),
        ("a/b/c.csv", "a/b", "c.csv", "street"),
    ],
)
def test_paths(spark, path, folder, name, kind):
    assert _one(spark, folder_of, path) == folder
    assert _one(spark, file_name_of, path) == name
    assert _one(spark, lambda c: file_kind(file_name_of(c)), path) == kind


@pytest.mark.parametrize("value", ["", "NA", "N/A", "null", "NaN", "n/a", "#N/A", "<NA>", "None", None])
def test_missing_tokens_become_null(spark, value):
    assert _one(spark, null_if_missing, value) is None


@pytest.mark.parametrize("value", ["Shoplifting ", "na", "Na", " NA", "0", "-"])
def test_other_text_is_kept_exactly(spark, value):
    assert _one(spark, null_if_missing, value) == value


@pytest.mark.parametrize(
    "text, value", [("-1.500000", -1.5), ("0.000000", 0.0), ("NaN", None), ("abc", None), (None, None)]
)
def test_coordinates(spark, text, value):
    assert _one(spark, to_coordinate, text) == value


def test_keyed_hash_is_md5_prefix(spark):
    import hashlib

    got = _one(spark, lambda c: keyed_hash32(c, 140), "abc")
    assert got == int(hashlib.md5(b"140:abc").hexdigest()[:8], 16)


def test_normal_form(spark):
    assert _one(spark, normal_form, "  Vehicle Crime \t") == "vehicle crime"


def test_cluster_settings_scale_with_the_input():
    from incidentlake.session import cluster_settings

    small = cluster_settings(8, 10 * 2**20)
    large = cluster_settings(8000, 100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "24"
    assert large["spark.sql.shuffle.partitions"] == str(100 * 2**40 // (128 * 2**20))
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_missing_counts_with_placeholders(spark):
    from incidentlake.operators.profiling import missing_counts

    df = spark.createDataFrame([("null", -0.0), ("x", 1.5), (None, None)], "crime_type string, longitude double")
    plain = {r.column: r.missing for r in missing_counts(df, "places").collect()}
    legacy = {r.column: r.missing for r in missing_counts(df, "places", sentinels=True).collect()}
    assert plain == {"crime_type": 1, "longitude": 1}
    assert legacy == {"crime_type": 2, "longitude": 2}
