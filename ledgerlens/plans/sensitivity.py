"""How far the reports' labels and ranks depend on chosen thresholds and weights.

Each report's costly part, up to the values that its threshold is compared with, is
worked out once. All settings are then applied to those values together.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.ranking import exact_percentiles, small_percentile
from ledgerlens.plans import cross_sell, customers, products, scorecard
from ledgerlens.session import checkpointed
from ledgerlens.sources.tables import SalesTables

PERCENTILE_CUTS = (0.5, 0.75, 0.9)
CHURN_MONTHS = (6, 12, 24)
MIN_MARGINS = (50, 100, 300)
# One score gets most of the weight, the other four share the rest.
MAIN_WEIGHT, OTHER_WEIGHT = Decimal("0.60"), Decimal("0.10")


def growth_matrix_labels(t: SalesTables, cuts: Sequence[float] = PERCENTILE_CUTS) -> DataFrame:
    """(setting, label) of every product with known growth, for each percentile cut."""
    means = checkpointed(products.averages(products.yoy_growth(products.annual_revenue(t))))
    revenue, growth = (exact_percentiles(means, column, cuts, key=["product_id"]).select(
        "p", F.col("value").alias(name)) for column, name in (("avg_revenue", "revenue"), ("avg_growth", "growth")))
    limits = revenue.join(growth, "p").select(F.collect_list(F.struct("p", "revenue", "growth"))).scalar()
    return means.select("avg_revenue", "avg_growth", F.explode(limits).alias("cut")).select(
        F.col("cut.p").alias("setting"),
        products.quadrant(F.col("avg_revenue") >= F.col("cut.revenue"), F.col("avg_growth") >= F.col("cut.growth"))
        .alias("label"))


def segment_labels(t: SalesTables, months: Sequence[int] = CHURN_MONTHS) -> DataFrame:
    """(setting, label) of every customer and order territory, for each number of silent months."""
    tiles = customers.tertiles(customers.value_metrics(t), with_aov=False)
    return tiles.withColumn("setting", F.explode(F.array(*map(F.lit, months)))).select(
        "setting", customers.segment_label(F.col("setting")).alias("label"))


def priority_labels(t: SalesTables, margins: Sequence[int] = MIN_MARGINS) -> DataFrame:
    """(setting, label) of every territory with a cross-sell gap, for each least margin."""
    missing = cross_sell.missing_customers(t, min(margins))
    targets = (missing.withColumn("setting", F.explode(F.array(*map(F.lit, margins))))
               .where(F.col("avg_margin") > F.col("setting"))
               .groupBy("setting", "territory").agg(F.sum("potential_customers").alias("targets")))
    # a row per setting and territory, whose number is fixed
    quartile = small_percentile("targets", 0.75).over(Window.partitionBy("setting"))
    return targets.withColumn("q3", quartile).select(
        "setting", cross_sell.priority_label(F.col("targets"), F.col("q3")).alias("label"))


def threshold_sensitivity(t: SalesTables) -> DataFrame:
    """Members of each label of the three reports under each of their settings."""
    labels = {"product_growth_matrix": growth_matrix_labels(t), "customer_segment_summary": segment_labels(t),
              "cross_sell_priority": priority_labels(t)}
    counted = [found.groupBy("setting", "label").agg(F.count("*").alias("members")).select(
        F.lit(report).alias("report"), F.col("setting").cast("decimal(5,2)").alias("setting"), "label", "members")
        for report, found in labels.items()]
    share = F.col("members") / F.sum("members").over(Window.partitionBy("report", "setting"))
    return counted[0].union(counted[1]).union(counted[2]).withColumn("share", share)


def report_threshold_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """How the labels of the product, customer and cross-sell reports shift with their thresholds."""
    return threshold_sensitivity(SalesTables(spark, root))


def weightings() -> list[dict[str, Decimal]]:
    """The scorecard's own weights, then one set for each score that stresses it."""
    return [scorecard.WEIGHTS, *({score: MAIN_WEIGHT if score == main else OTHER_WEIGHT
                                  for score in scorecard.WEIGHTS} for main in scorecard.WEIGHTS)]


def ranks_by_weighting(scores: DataFrame) -> DataFrame:
    """Each territory's rank under the scorecard's weights, and its best and worst under all.

    Every weighting is one entry of an array, so the scores are read once.
    """
    composites = F.array(*[F.struct(F.lit(i).alias("weighting"), scorecard.composite_score(w).alias("score"))
                           for i, w in enumerate(weightings())])
    each = scores.select("territory_id", F.explode(composites).alias("c")).select("territory_id", "c.*")
    ranked = each.withColumn("rank", F.rank().over(Window.partitionBy("weighting").orderBy(F.desc("score"))))
    own = F.col("weighting") == 0
    return ranked.groupBy("territory_id").agg(
        F.max(F.when(own, F.col("score"))).alias("base_score"), F.max(F.when(own, F.col("rank"))).alias("base_rank"),
        F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"))


def scorecard_weight_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Which territories keep their scorecard rank under other weights."""
    return ranks_by_weighting(scorecard.normalized_scores(scorecard.metrics(SalesTables(spark, root))))


def _counted_sql(report: str, setting: str, source: str) -> str:
    return (f"SELECT '{report}' AS report, CAST({setting} AS DECIMAL(5,2)) AS setting, label, count(*) AS members, "
            f"count(*) / sum(count(*)) OVER () AS share FROM ({source}) GROUP BY label")


def _replaced(sql: str, old: str, new: object) -> str:
    """A report's statement with one of its thresholds changed."""
    assert old in sql
    return sql.replace(old, str(new))


# The three reports' own statements, run once per setting.
REPORT_THRESHOLD_SENSITIVITY_SQL = " UNION ALL ".join(f"SELECT * FROM ({sql})" for sql in [
    *(_counted_sql("product_growth_matrix", cut, "SELECT product_classification AS label FROM ("
                   + _replaced(products.PRODUCT_GROWTH_MATRIX_SQL, "0.75)", f"{cut})") + ")")
      for cut in PERCENTILE_CUTS),
    *(_counted_sql("customer_segment_summary", months, "SELECT customer_segment AS label, unnest(range(customer_count)) FROM ("
                   + _replaced(customers.CUSTOMER_SEGMENT_SUMMARY_SQL, "> 12", f"> {months}") + ")")
      for months in CHURN_MONTHS),
    *(_counted_sql("cross_sell_priority", margin, "SELECT opportunity_priority AS label FROM ("
                   + _replaced(cross_sell.CROSS_SELL_PRIORITY_SQL, "avg_margin > 100", f"avg_margin > {margin}") + ")")
      for margin in MIN_MARGINS)])

SCORECARD_WEIGHT_SENSITIVITY_SQL = f"""WITH c AS (
    {' UNION ALL '.join(f'''SELECT territory_id, {i} AS weighting,
        CAST(round({' + '.join(f'{score} * {w}' for score, w in weights.items())}, 2) AS DECIMAL(5,2)) AS score
    FROM ({scorecard.TERRITORY_NORMALIZED_SCORES_SQL})''' for i, weights in enumerate(weightings()))}
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY weighting ORDER BY score DESC) AS INTEGER) AS rank FROM c)
SELECT territory_id, max(score) FILTER (WHERE weighting = 0) AS base_score,
       max(rank) FILTER (WHERE weighting = 0) AS base_rank, min(rank) AS best_rank, max(rank) AS worst_rank
FROM r GROUP BY territory_id"""
