import time
from pathlib import Path

from ledgerlens.llm.common import FREE_SHUFFLES, saved


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {path.name for folder in disk.localDirsString() for path in Path(folder).rglob("shuffle_*")}


def test_saved_table_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES)
    counts = spark.range(1000).selectExpr("id % 10 AS key").groupBy("key").count()
    table = saved(counts)
    for _ in range(50):  # files go in the background
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(FREE_SHUFFLES) == setting
    assert sorted(map(tuple, table.collect())) == [(key, 100) for key in range(10)]
    assert sorted(map(tuple, counts.collect())) == [(key, 100) for key in range(10)]  # can still be computed
