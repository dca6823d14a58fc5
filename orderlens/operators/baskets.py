"""Products that the same customers buy.

A customer has bought a product or not, so each customer comes down to a set of
products, at most as large as the catalogue. Customers with equal sets are
counted once, and a large set, such as the guest account's, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = 256  # products of a set that one row pairs with those after them


def products_bought_together(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of products with a common buyer, and how much likelier than chance that is.

    Columns: product_a and product_b (the smaller id first), customers_a,
    customers_b, customers_both, and lift: customers_both over the number that
    independent buying would give. Orders without a customer or with an unknown
    product don't count. Double submissions name the same customer and product,
    so the orders need no cleaning.
    """
    bought = (orders.filter("customer_id is not null").select("customer_id", "product_id").distinct()
              .join(products.select("product_id"), "product_id", "left_semi"))
    sets = (bought.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_id")).alias("bought"))
            .groupBy("bought").agg(F.count(F.lit(1)).alias("customers")))
    parts = sets.withColumn("first", F.explode(F.sequence(F.lit(1), F.size("bought"), F.lit(SPREAD)))).repartition("bought", "first")
    firsts = parts.select("customers", "bought", "first", F.posexplode(F.slice("bought", F.col("first"), SPREAD)).alias("place", "product_a"))
    after = F.slice("bought", F.col("first") + F.col("place") + 1, F.size("bought"))
    both = (firsts.select("customers", "product_a", F.explode(after).alias("product_b"))
            .groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers_both")))
    buyers = firsts.groupBy("product_a").agg(F.sum("customers").alias("customers_a"))
    everyone = sets.agg(F.sum("customers").cast("double")).scalar()
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return (both.join(buyers, "product_a")
            .join(buyers.toDF("product_b", "customers_b"), "product_b")
            .select("product_a", "product_b", "customers_a", "customers_b", "customers_both",
                    (F.col("customers_both") * everyone / chance).alias("lift")))
