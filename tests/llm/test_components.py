import random

import numpy as np
from pyspark.sql.functions import col, spark_partition_id, when

from feedscope.llm.components import connected_components, local_connected_components
from feedscope.llm.skew import most_frequent, salted_join
from tests.support import make_df


def test_shuffled_path_forms_single_component():
    path = np.random.default_rng(0).permutation(5000)
    assert local_connected_components(5001, path[:-1], path[1:]).tolist() == [
        0
    ] * 5000 + [5000]


def test_finds_path_and_star_components_spanning_multiple_groups(spark):
    path = [(node, node + 1) for node in range(-5, 300)]
    star = [(2000, node) for node in range(1000, 1400)]
    edges = path + star + [(5001, 5000), (5000, 5001), (7000, 7000)]
    random.Random(0).shuffle(edges)
    actual = dict(
        connected_components(
            make_df(spark, edges, "a long, b long"), arcs_per_group=200
        ).collect()
    )
    expected = dict.fromkeys(range(-5, 301), -5) | dict.fromkeys(
        [*range(1000, 1400), 2000], 1000
    )
    assert actual == expected | {5000: 5000, 5001: 5000}


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, no_broadcasts):
    skewed_df = spark.range(4000).withColumn(
        "key", when(col("id") < 3900, 0).otherwise(col("id"))
    )
    lookup_df = make_df(spark, [(0, "hot"), (3999, "rare")], "key long, name string")
    joined = salted_join(
        skewed_df, lookup_df, ["key"], col("id"), how="left"
    ).withColumn("task", spark_partition_id())
    partition_counts = joined.groupBy("name", "task").count().toPandas().fillna("none")
    assert partition_counts.groupby("name")["count"].sum().to_dict() == {
        "hot": 3900,
        "none": 99,
        "rare": 1,
    }
    assert (partition_counts["name"] == "hot").sum() > 1


def test_most_frequent_respects_per_group_limit(spark):
    rows = [("a", 100), ("a", 9), ("a", 1), ("b", 50), ("b", 2), ("b", 2)]
    counts = make_df(spark, rows, "g string, count long")
    assert sorted(most_frequent(counts, 2, by="g").collect()) == [
        ("a", 9),
        ("a", 100),
        ("b", 50),
    ]
