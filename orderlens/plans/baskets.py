"""Market basket analysis: frequent product pairs with their confidence and lift."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
)

from orderlens.scratch import Scratch

_PAIR_COLUMNS = ["product_a", "product_b"]
# Limits on the orders excluded from pair generation: how many, and the size they must exceed.
_MAX_LARGE_ORDERS = 1000
_LARGE_ORDER_THRESHOLD = 100


def find_frequent_pairs(
    lines: DataFrame,
    min_orders: int = 5,
    one_order_in: int = 10_000,
    large: int = _LARGE_ORDER_THRESHOLD,
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` and ``1 / one_order_in`` of all orders.

    Each order is treated as a set of products; lines with a null order or product id are ignored.
    The result has order counts for the pair and for each product, the confidence in both
    directions, and the lift.

    Pairs are generated only from products that meet the minimum support on their own (Apriori
    pruning), and the relative threshold bounds how many of those there are. A pair with support t
    must also occur outside the t - 1 largest orders. Up to that many orders with more than
    ``large`` products are therefore excluded from pair generation and only checked for candidate
    pairs found in other orders.
    """
    scratch = Scratch(lines.sparkSession)
    items = scratch.keep(lines.select("order_id", "product_id").dropna().distinct())
    order_count = items.select("order_id").distinct().count()
    min_support = max(min_orders, math.ceil(order_count / one_order_in), 1)
    product_counts = items.groupBy("product_id").agg(count("*").alias("orders"))
    frequent_products = scratch.keep(
        product_counts.filter(col("orders") >= min_support)
    )
    baskets = scratch.keep(
        items.join(frequent_products, "product_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("products"))
        .filter(size("products") > 1)
    )
    basket_size = size("products")
    large_baskets = baskets.filter(basket_size > large).orderBy(
        basket_size.desc(), "order_id"
    )
    large_baskets = scratch.keep(
        large_baskets.limit(min(min_support - 1, _MAX_LARGE_ORDERS))
    )

    remaining_products = F.slice("products", col("place") + 2, basket_size)
    candidates = (
        baskets.join(large_baskets, "order_id", "left_anti")
        .select("products", posexplode("products").alias("place", "product_a"))
        .select("product_a", explode(remaining_products).alias("product_b"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("elsewhere"))
        .filter(col("elsewhere") >= min_support - large_baskets.count())
    )
    large_order_index = large_baskets.select(
        "order_id", explode("products").alias("product_id")
    )
    large_order_index = large_order_index.groupBy("product_id").agg(
        collect_list("order_id").alias("large")
    )
    products = frequent_products.join(large_order_index, "product_id", "left")
    for side in "ab":
        renamed = products.toDF(f"product_{side}", f"orders_{side}", f"large_{side}")
        candidates = candidates.join(renamed, f"product_{side}")

    large_order_support = coalesce(
        array_size(array_intersect("large_a", "large_b")), lit(0)
    )
    support = col("orders_both").cast("double")
    return (
        candidates.withColumn("orders_both", col("elsewhere") + large_order_support)
        .filter(col("orders_both") >= min_support)
        .select(
            *_PAIR_COLUMNS,
            "orders_both",
            "orders_a",
            "orders_b",
            (support / col("orders_a")).alias("confidence_a_to_b"),
            (support / col("orders_b")).alias("confidence_b_to_a"),
            (
                support
                * order_count
                / (col("orders_a").cast("double") * col("orders_b"))
            ).alias("lift"),
        )
    )
