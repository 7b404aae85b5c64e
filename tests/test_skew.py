"""A crime id that holds a third of all rows: the merge splits it instead of sending it to one task.

The rows are made up for the test: one hot id appears under many months (so
its rows stay distinct after deduplication) next to many ordinary ids.
"""

import pytest
from pyspark.sql import functions as F

from incidentlake.operators.merge import merge_incidents
from incidentlake.schemas import OUTCOMES_SCHEMA

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_id_is_split_and_the_result_is_exact(spark, skew_conf):
    n_hot, n_cold = 30_000, 60_000
    month = F.format_string("%04d-%02d", (F.col("id") / 12).cast("int") + 1, F.col("id") % 12 + 1)
    hot = spark.range(n_hot).select(F.lit("hot").alias("crime_id"), month.alias("month"))
    cold = spark.range(n_cold).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("crime_id"),
                                      F.lit("2020-01").alias("month"))
    # Skew is judged on shuffle bytes, so every row carries text that does not compress away.
    places = hot.unionByName(cold).select(
        "crime_id", "month", F.lit("North").alias("reported_by"), F.lit(1.0).alias("longitude"),
        F.lit(2.0).alias("latitude"), F.lit("Theft").alias("crime_type"),
        F.md5(F.concat("crime_id", "month")).alias("last_outcome_category"), F.lit("2020-01").alias("source_month"),
    )
    outcomes = spark.createDataFrame([("hot", "Suspect charged"), ("hot", "Offender fined")], OUTCOMES_SCHEMA).unionByName(
        spark.range(0, n_cold, 2).select(F.concat(F.lit("c"), F.col("id").cast("string")).alias("crime_id"),
                                         F.lit("Local resolution").alias("outcome_type"))
    )
    merged = merge_incidents(places, outcomes)
    rows = merged.groupBy((F.col("crimeId") == "hot").alias("is_hot")).count().collect()
    assert {r.is_hot: r["count"] for r in rows} == {True: 2 * n_hot, False: n_cold}
    merged.collect()
    # The adaptive plan of the executed query, final after the collect.
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "skew=true" in plan
