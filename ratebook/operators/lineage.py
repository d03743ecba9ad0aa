"""Track products across renames and mergers using their shared meters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr

from ratebook.operators.graphs import find_connected_components
from ratebook.operators.skew import SkewedKeys
from ratebook.sources.scratch import materialize


def product_lineage(prices: DataFrame) -> DataFrame:
    """Assign each product to a lineage, the connected component of products that share meters.

    Each of a meter's products is linked to its minimum product ID, the anchor. This gives the same
    components as linking all pairs and ensures each meter is counted exactly once.
    """
    product_prices = prices.filter("product_id IS NOT NULL")
    meter_products = materialize(
        product_prices.select("meter_id", "product_id").distinct()
    )
    anchors = meter_products.groupBy("meter_id").agg(
        F.min("product_id").alias("anchor")
    )
    edges = materialize(
        SkewedKeys(meter_products, ["meter_id"])
        .join(meter_products, anchors)
        .groupBy("product_id", "anchor")
        .agg(expr("count_if(product_id = anchor) AS meters"))
    )
    components = find_connected_components(
        edges.selectExpr("product_id AS a", "anchor AS b")
    )
    members = (
        edges.groupBy("product_id")
        .agg(F.sum("meters").alias("meters"))
        .join(components.withColumnRenamed("node", "product_id"), "product_id", "left")
        .withColumn("component", coalesce("component", "product_id"))
    )
    lineages = members.groupBy("component").agg(
        F.min("product_id").alias("lineage_id"),
        count("*").alias("product_count"),
        F.sum("meters").alias("meter_count"),
    )
    return (
        SkewedKeys(components, ["component"])
        .join(members, lineages)
        .select("product_id", "lineage_id", "product_count", "meter_count")
    )
