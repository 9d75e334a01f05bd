"""Settings of the sessions that jobs run in."""

from ledgerlens.session import small_task_session


def test_tasks_stay_small_with_few_shuffle_partitions(spark):
    few = spark.newSession()
    few.conf.set("spark.sql.shuffle.partitions", "2")
    few.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    few.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "10k")
    dealt = small_task_session(few).range(200_000).repartition("id")
    assert dealt.rdd.getNumPartitions() > 8
    assert few.conf.get("spark.sql.shuffle.partitions") == "2"
