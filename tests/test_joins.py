"""Tests that join results are independent of join strategy and hot keys are split across tasks."""

import pytest
from pyspark.sql.functions import expr, lit, repeat, spark_partition_id

from assaymill.operators.joins import (
    MAX_BROADCAST_BYTES_CONF,
    HOT_KEY_ROWS_CONF,
    Lookup,
    salted_join,
)
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import make_df

KEYS = (
    ["hot"] * 40
    + [None] * 30
    + ["hot without partner"] * 20
    + ["", "rare", "rare", "lone"]
)
ROWS = list(enumerate(KEYS))
LABELS = {"hot": 1, None: 2, "rare": 3, "unused": 4}
MATCHED = [(number, key, LABELS[key]) for number, key in ROWS if key in LABELS]
UNMATCHED = [(number, key, None) for number, key in ROWS if key not in LABELS]
EXPECTED = {
    "inner": MATCHED,
    "left": MATCHED + UNMATCHED,
    "full": [*MATCHED, *UNMATCHED, (None, "unused", 4)],
    "left_semi": [row[:2] for row in MATCHED],
    "left_anti": [row[:2] for row in UNMATCHED],
}


@pytest.mark.parametrize("how", EXPECTED)
def test_salting_preserves_join_results(any_scale, how):
    df = make_df(any_scale, "id long, key string", ROWS)
    lookup_df = make_df(any_scale, "key string, label int", LABELS.items())
    assert_same_rows(salted_join(df, lookup_df, ["key"], "id", how), EXPECTED[how])


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set(HOT_KEY_ROWS_CONF, "1000")
    skewed_df = session.range(90_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))

    joined_df = salted_join(skewed_df, session.range(90_000).toDF("key"), ["key"], "id")

    sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 0.2 * sum(sizes)


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_broadcast_threshold_accounts_for_string_size(
    spark, length, is_broadcast
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "100000")
    df = session.range(100)

    lookup = Lookup.of(df.withColumn("text", repeat(lit("x"), length)))

    assert lookup.n_bytes > 100 * length
    assert (
        "BroadcastHashJoin" in get_physical_plan(lookup.attach(df, ["id"], "id"))
    ) == is_broadcast
