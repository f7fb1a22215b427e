"""Customer and review metrics against their DuckDB statements."""

import pytest

from marketlens import jobs


def test_all_years_view_is_published(spark, sf01):
    jobs.active_years(spark, sf01)
    assert [r.year for r in spark.table("all_years").orderBy("year").collect()] == [2016, 2017, 2018]
