from pyspark import TaskContext
from pyspark.sql.functions import col

from feedscope.llm.tasks import map_groups, get_shuffle_partitions


def test_map_groups_assigns_whole_groups_to_partitions_round_robin(spark):
    def summarize_group(group):
        return {
            "key": [group["key"][0].as_py()],
            "rows": [len(group)],
            "task": [TaskContext.get().partitionId()],
        }

    df = spark.range(80).withColumn("key", col("id") % 8)
    result = map_groups(
        df, ["key"], summarize_group, "key long, rows long, task int", turn=col("key")
    )
    assert sorted(result.collect()) == [
        (key, 10, key % get_shuffle_partitions(df)) for key in range(8)
    ]
