"""Bouquet price validation and seasonal flower substitution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from polyloom.jobs.florist.schema import SEASONS
from polyloom.operators.joins import skew_join
from polyloom.operators.traversal import find_nearest_goal


def find_underpriced_bouquets(
    flowers: DataFrame, bouquets: DataFrame, bunches: DataFrame
) -> DataFrame:
    """Return the bouquets priced at or below the exact total cost of their flowers.

    This rule spans three tables, so it cannot be expressed as a column check constraint. Duplicate flowers
    use the highest unit cost.
    """
    unit_costs = flowers.groupBy(col("nombre_flor").alias("flor")).agg(
        F.max("coste_unitario").alias("cost")
    )
    bouquet_costs = (
        skew_join(bunches, unit_costs, ["flor"])
        .groupBy(col("ramo").alias("referencia"))
        .agg(F.sum(col("unidades") * col("cost")).alias("total_cost"))
    )
    bouquets_with_cost = skew_join(
        bouquets.select("referencia", "nombre_ramo", "precio"),
        bouquet_costs,
        ["referencia"],
    )
    return bouquets_with_cost.where("precio <= total_cost")


def find_seasonal_substitutes(flowers: DataFrame) -> DataFrame:
    """For each flower and season, return the nearest in-season flower in its substitute chain and the hop count.

    The substitute graph is replicated per season so that a single traversal covers all four.
    """
    flower_seasons = flowers.where("nombre_flor <> ''").withColumn(
        "season", explode(lit(list(SEASONS)))
    )
    node = struct(col("nombre_flor").alias("flower"), "season")
    substitute = struct(col("flor_sustituta").alias("flower"), "season")
    paths = find_nearest_goal(
        flower_seasons.where("flor_sustituta <> ''").select(
            node.alias("src"), substitute.alias("dst")
        ),
        flower_seasons.where("temporada = season").select(node),
    )
    nodes = flower_seasons.select(node.alias("node")).distinct()
    return nodes.join(paths, "node", "left").selectExpr(
        "node.*", "goal.flower AS replacement", "hops"
    )
