"""A long chain of renamed listings (made up) is one group."""

from pyspark.sql import functions as F

from eventlake.operators.identity import identity_groups


def test_chain_is_one_group(spark):
    # Row i shares its source id with row i - 1 or its link with row i + 1, in turn.
    rows = spark.range(40).select(
        F.format_string("%03d", F.pmod(F.col("id") * 7, F.lit(40))).alias("id"),
        F.lit("s").alias("source_name"),
        F.concat(F.lit("e"), F.floor(F.col("id") / 2)).alias("source_event_id"),
        F.concat(F.lit("https://x.example/"), F.floor((F.col("id") + 1) / 2)).alias("source_url"),
    )
    alone = spark.createDataFrame([("999", "s", None, "https://x.example/")], rows.schema)
    sources = spark.createDataFrame([("s", "https://x.example/")], "source_name string, url string")
    got = identity_groups(rows.union(alone), sources).groupBy("group_id", "group_size").count().collect()
    assert {tuple(r) for r in got} == {("000", 40, 40), ("999", 1, 1)}
