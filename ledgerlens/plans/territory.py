"""Territory growth and profit, their quartiles, and the quartile report.

Growth and profit come from the figures stored on each territory, not from
order sums. The territory table has a fixed, small size, so its quartiles
use ordinary windows over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import growth, quartile_label, territory_label
from ledgerlens.functions.formatting import money_text, percent_text
from ledgerlens.plans.oracle_sql import money, percent
from ledgerlens.sources.tables import SalesTables
from ledgerlens.sources.writers import written_report


def growth_profit(territory: DataFrame) -> DataFrame:
    """Label, growth and profit for last year and this year, per territory."""
    return territory.select(
        "territory_id",
        territory_label().alias("region"),
        growth("sales_ytd", "sales_last_year").alias("yoy_growth"),
        (F.col("sales_last_year") - F.col("cost_last_year")).alias("profit_last_year"),
        (F.col("sales_ytd") - F.col("cost_ytd")).alias("profit_ytd"))


def _quartile(value: str) -> F.Column:
    w = Window.orderBy(F.col(value).asc_nulls_first(), F.col("territory_id"))
    return F.ntile(4).over(w)


def quartiles(growth_profit_df: DataFrame) -> DataFrame:
    """Quartiles of growth, last year's profit and this year's profit.

    ntile(4) ascending, NULL lowest, ties broken by territory id.
    """
    return growth_profit_df.select(
        "*",
        _quartile("yoy_growth").alias("growth_quartile"),
        _quartile("profit_last_year").alias("profit_last_year_quartile"),
        _quartile("profit_ytd").alias("profit_ytd_quartile"))


def quartile_ranking(territory: DataFrame) -> DataFrame:
    """The territory report: growth and profit with their quartile labels,
    highest growth quartile first."""
    q = quartiles(growth_profit(territory))
    return (q.orderBy(F.col("growth_quartile").desc(), F.col("territory_id"))
             .select("region",
                     percent_text("yoy_growth").alias("yoy_growth_percent"),
                     quartile_label("growth_quartile").alias("yoy_growth_ranking"),
                     money_text("profit_ytd").alias("profit_margin_ytd"),
                     quartile_label("profit_ytd_quartile").alias("profit_margin_ytd_ranking")))


def _territory(spark: SparkSession, root: str) -> DataFrame:
    return SalesTables(spark, root, drop_invalid_rows=True).territory


def territory_growth_profit(spark: SparkSession, root: str) -> DataFrame:
    return growth_profit(_territory(spark, root))


def territory_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return quartiles(growth_profit(_territory(spark, root))).select(
        "territory_id", "growth_quartile", "profit_last_year_quartile",
        "profit_ytd_quartile")


def territory_quartile_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Every territory labelled by growth quartile and year-to-date profit quartile."""
    return written_report(quartile_ranking(_territory(spark, root)), "territory-quartile-ranking")


_GROWTH_SQL = """g AS (
    SELECT territory_id, name || ' ' || country_region_code AS region,
           CASE WHEN sales_last_year <> 0 THEN CAST(sales_ytd - sales_last_year AS DOUBLE) / CAST(sales_last_year AS DOUBLE) END AS yoy_growth,
           sales_last_year - cost_last_year AS profit_last_year,
           sales_ytd - cost_ytd AS profit_ytd
    FROM territory
),
q AS (
    SELECT *,
        ntile(4) OVER (ORDER BY yoy_growth ASC NULLS FIRST, territory_id) AS growth_quartile,
        ntile(4) OVER (ORDER BY profit_last_year ASC NULLS FIRST, territory_id) AS profit_last_year_quartile,
        ntile(4) OVER (ORDER BY profit_ytd ASC NULLS FIRST, territory_id) AS profit_ytd_quartile
    FROM g
)"""

TERRITORY_GROWTH_PROFIT_SQL = f"""WITH {_GROWTH_SQL}
SELECT territory_id, region, yoy_growth, profit_last_year, profit_ytd FROM g"""

TERRITORY_QUARTILES_SQL = f"""WITH {_GROWTH_SQL}
SELECT territory_id, growth_quartile, profit_last_year_quartile, profit_ytd_quartile FROM q"""


def _label_sql(c: str) -> str:
    return (f"CASE WHEN {c} = 4 THEN 'Top Quartile (Top 25%)' WHEN {c} = 3 THEN 'Third Quartile' "
            f"WHEN {c} = 2 THEN 'Second Quartile' ELSE 'Bottom Quartile (Bottom 25%)' END")


TERRITORY_QUARTILE_RANKING_SQL = f"""WITH {_GROWTH_SQL}
SELECT region, {percent('yoy_growth')} AS yoy_growth_percent,
       {_label_sql('growth_quartile')} AS yoy_growth_ranking,
       {money('profit_ytd')} AS profit_margin_ytd,
       {_label_sql('profit_ytd_quartile')} AS profit_margin_ytd_ranking
FROM q ORDER BY growth_quartile DESC, territory_id"""
