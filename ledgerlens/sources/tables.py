"""Reading the sales tables with their declared schemas.

A file is checked against the declared schema before any row is used: the
column names and types must match exactly (nullability aside), otherwise the
file is rejected whole with an error that names it. Nothing is coerced.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed, small_task_session
from ledgerlens.sources.schemas import REQUIRED, SCHEMAS


class SchemaMismatch(ValueError):
    """A table file whose columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str, path: str) -> None:
    declared = [(f.name, f.dataType) for f in SCHEMAS[name].fields]
    found = [(f.name, f.dataType) for f in df.schema.fields]
    if declared != found:
        missing = [n for n, _ in declared if n not in dict(found)]
        extra = [n for n, _ in found if n not in dict(declared)]
        wrong = [f"{n}: {t.simpleString()} (want {dict(declared)[n].simpleString()})"
                 for n, t in found if n in dict(declared) and dict(declared)[n] != t]
        raise SchemaMismatch(
            f"rejected {path}: missing {missing}, unexpected {extra}, "
            f"wrong types {wrong}")


def read_table(spark: SparkSession, root: str, name: str, *,
               drop_invalid_rows: bool = False) -> DataFrame:
    """Read one table from ``root/name.parquet`` with its declared schema.

    With ``drop_invalid_rows`` rows that leave a required column NULL are
    rejected; otherwise rows are returned exactly as stored.
    """
    path = table_path(root, name)
    df = spark.read.parquet(path)
    check_schema(df, name, path)
    if drop_invalid_rows:
        df = df.where(~invalid_row_condition(name))
    return df


def invalid_row_condition(name: str):
    """True for a row that leaves one of the table's required columns NULL."""
    cond = None
    for col in REQUIRED[name]:
        test = F.col(col).isNull()
        cond = test if cond is None else (cond | test)
    return cond


@dataclass
class SalesTables:
    """The seven sales tables of one data drop, read on first use."""

    spark: SparkSession
    root: str
    drop_invalid_rows: bool = False
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _derived: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        self.spark = small_task_session(self.spark)

    def derived(self, name: str, build) -> DataFrame:
        """A table built from these tables once, checkpointed, and shared by
        every step of a job that asks for it by ``name``."""
        if name not in self._derived:
            self._derived[name] = checkpointed(build(self))
        return self._derived[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(
                self.spark, self.root, name,
                drop_invalid_rows=self.drop_invalid_rows)
        return self._cache[name]

    @property
    def territory(self) -> DataFrame:
        return self.table("territory")

    @property
    def product_category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def product_subcategory(self) -> DataFrame:
        return self.table("product_subcategory")

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def customer_account(self) -> DataFrame:
        return self.table("customer_account")

    @property
    def sales_order_header(self) -> DataFrame:
        return self.table("sales_order_header")

    @property
    def sales_order_detail(self) -> DataFrame:
        return self.table("sales_order_detail")
