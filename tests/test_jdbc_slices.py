"""The parallel-read predicates for text keys cover every row exactly once.

No database is needed: Spark evaluates the same SQL predicates over a frame of ids, including
upper-case, non-hex, empty and NULL ids (made up for the test).
"""

from functools import reduce

from pyspark.sql import functions as F

from marketlens.sources.jdbc import hex_key_predicates
from marketlens.sources.tables import read_table


def test_predicates_partition_the_keys(spark, sf01):
    made_up = spark.createDataFrame(
        [("A1b2",), ("zz",), ("",), (None,), ("9f",), ("é1",)], "order_id string"
    )
    ids = read_table(spark, sf01, "shop_orders").select("order_id").unionByName(made_up)
    predicates = hex_key_predicates("order_id")
    hits = reduce(
        lambda a, b: a + b,
        [F.when(F.expr(p), 1).otherwise(0) for p in predicates],
    )
    counts = ids.select(hits.alias("hits")).groupBy("hits").count().collect()
    assert {r.hits: r["count"] for r in counts} == {1: ids.count()}
