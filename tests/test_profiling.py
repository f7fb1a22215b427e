"""Profiles of the raw tables against their DuckDB statements, plus hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.operators import profiling
from marketlens.operators.quantiles import exact_quantiles
from marketlens.sources.tables import ROW_ORDER, with_stored_order
from tests.compare import assert_same_rows

CASES = [
    (jobs.table_shape, profiling.TABLE_SHAPE_SQL),
    (jobs.column_info, profiling.COLUMN_INFO_SQL),
    (jobs.null_counts, profiling.NULL_COUNTS_SQL),
    (jobs.preview_rows, profiling.PREVIEW_ROWS_SQL),
    (jobs.value_counts, profiling.VALUE_COUNTS_SQL),
    (jobs.value_histogram, profiling.VALUE_HISTOGRAM_SQL),
    (jobs.top_values, profiling.TOP_VALUES_SQL),
    (jobs.distinct_count, profiling.DISTINCT_COUNT_SQL),
    (jobs.distinct_values, profiling.DISTINCT_VALUES_SQL),
    (jobs.describe_numeric, profiling.DESCRIBE_NUMERIC_SQL),
    (jobs.mean_items_per_order, profiling.MEAN_ITEMS_PER_ORDER_SQL),
    (jobs.missing_milestones, profiling.MISSING_MILESTONES_SQL),
    (jobs.duplicate_count, profiling.DUPLICATE_COUNT_SQL),
    (jobs.cleaning_audit, profiling.CLEANING_AUDIT_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_sample_tables(spark, sf01, duck_sf01, job, statement):
    assert_same_rows(job(spark, sf01), duck_sf01.sql(statement))


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_tables(spark, odd, duck_odd, job, statement):
    assert_same_rows(job(spark, odd), duck_odd.sql(statement))


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = {r.quantile: r.value for r in exact_quantiles(df, ["x"], [0.25, 0.5, 0.75]).collect()}
    assert got == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}


def test_quantiles_of_empty_column_are_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert [r.value for r in exact_quantiles(df, ["x"], [0.5]).collect()] == [None]


def test_quantiles_with_many_buckets_and_a_hot_value(spark):
    # A value holding most rows, plus a spread of others, across many buckets.
    rows = [(7.0,)] * 500 + [(float(i),) for i in range(300)]
    df = spark.createDataFrame(rows, "x double").repartition(5)
    values = sorted(r[0] for r in rows)
    n = len(values)
    for q in (0.1, 0.5, 0.9, 0.99):
        pos = q * (n - 1)
        lo, hi = int(pos), min(int(pos) + 1, n - 1)
        want = values[lo] + (values[hi] - values[lo]) * (pos - lo)
        got = exact_quantiles(df, ["x"], [q], buckets=16).first().value
        assert got == pytest.approx(want)


def test_duplicate_count_nulls_compare_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), (None,), (None,)], "k string")
    assert profiling.duplicate_count(df, ["k"]).first().duplicate_rows == 3


def test_null_counts_treat_nan_as_missing_and_blank_as_present(spark):
    df = spark.createDataFrame([(float("nan"), ""), (1.0, "unknown"), (None, None)], "x double, s string")
    got = {r.column_name: r.null_count for r in profiling.null_counts({"t": df}).collect()}
    assert got == {"x": 2, "s": 1}


def test_value_counts_exclude_null(spark):
    df = spark.createDataFrame([("SP",), ("SP",), ("sp",), (None,)], "s string")
    got = [(r.value, r.n) for r in profiling.value_counts(df, "s").collect()]
    assert got == [("SP", 2), ("sp", 1)]


def test_describe_numeric_on_decimals(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "x int").select(
        F.col("x").cast("decimal(12,2)").alias("x")
    )
    r = profiling.describe_numeric([("t", df, "x")]).first()
    assert (r.n, r.mean, r.min, r.p25, r.p50, r.p75, r.max) == (4, 4.0, 1.0, 1.75, 2.5, 4.75, 10.0)


def test_describe_and_impute_read_each_table_a_few_times(spark, tmp_path):
    """However many columns are described, the histograms share their scans."""
    path = str(tmp_path / "t")
    spark.range(100).selectExpr("id * 1.5 AS a", "id % 7 AS b", "nullif(id, 3) AS c", "-id AS d").write.parquet(path)
    df = spark.read.parquet(path)
    described = profiling.describe_numeric([("t", df, c) for c in "abcd"])
    plan = described._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert plan.count("FileScan") <= 3
    assert {r.column_name: r.p50 for r in described.collect()} == {"t.a": 74.25, "t.b": 3.0, "t.c": 50.0, "t.d": -49.5}


def test_preview_takes_rows_from_the_first_files(spark, tmp_path):
    path = str(tmp_path / "t")
    for k in range(6):
        spark.range(3 * k, 3 * k + 3).coalesce(1).write.mode("append").parquet(path)
    df = with_stored_order(spark.read.parquet(path))
    want = [r.id for r in df.orderBy(ROW_ORDER).limit(5).collect()]
    assert [r.id for r in profiling.preview_rows(df).collect()] == want
    assert profiling.preview_rows(df, 100).count() == 18
