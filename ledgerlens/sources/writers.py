"""Writing result tables.

Tables are written as parquet folders. Spark's file committer publishes a
folder's files only when the job succeeds, and a ``_SUCCESS`` marker tells a
finished table from one cut off by a failure.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write ``df`` as a parquet table at ``path`` and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write finished."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS"))


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def written_report(report: DataFrame, name: str) -> DataFrame:
    """Write a sorted report as a table and return its rows in the report's order.

    Tables keep no row order, so the written one numbers its rows as they were
    sorted in a further column, ``report_row``. The numbers rise but have gaps.
    """
    spark = report.sparkSession
    path = write_table(report.withColumn("report_row", F.monotonically_increasing_id()),
                       fresh_folder(spark, name))
    return spark.read.parquet(path).orderBy("report_row").drop("report_row")


def input_version(spark: SparkSession, root: str, tables: Iterable[str]) -> str:
    """A short name for the present contents of ``tables`` under ``root``.

    It changes when a file is added, removed or rewritten, as path, length and
    modification time tell, so results kept under it never outlive their input.
    """
    jvm, seen = spark.sparkContext._jvm, []
    for table in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            seen.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(seen)).encode()).hexdigest()[:16]


def code_version(package: Path = Path(__file__).parent.parent,
                 parts: Iterable[str] = ("functions", "operators", "plans", "sources")) -> str:
    """A short name for the present code of the sales jobs.

    Stored results are kept under it, so that a corrected rule or a changed
    threshold is never answered with tables from before the change.
    """
    code = hashlib.sha256()
    for path in sorted(path for part in parts for path in (package / part).glob("*.py")):
        code.update(path.name.encode() + path.read_bytes())
    return code.hexdigest()[:16]
