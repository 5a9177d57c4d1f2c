"""Styles that export customers are likely to want, learned from what all of them bought."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.ranking import number_rows
from salesmart.session import scratch_path
from salesmart.sources.files import read_parquet, write_parquet


def recommend_styles_to_customers(intl: DataFrame, k: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """The ``k`` styles each customer has not bought that suit them best.

    Matrix factorization gives customers and styles short vectors whose product
    says how likely one buys the other; repeated purchases count as surer signs.
    Returns ``Customer``, ``rank_no`` (from 1), ``Style`` and ``Score``.
    Customers are the same if their names are equal but for case and surrounding
    spaces.  Lines without a name or a style teach nothing.
    """
    spark = intl.sparkSession
    customer = F.upper(F.trim("CUSTOMER"))
    bought = (
        intl.where((customer != "") & (F.col("Style") != "Unknown"))
        .groupBy(customer.alias("Customer"), "Style")
        .agg(F.log1p(F.count(F.lit(1))).cast("float").alias("taste"))
    )
    customers = number_rows(bought.groupBy("Customer").agg(F.count(F.lit(1)).alias("held")), "customer_no")
    styles = number_rows(bought.select("Style").distinct(), "style_no")
    path = scratch_path(spark, "tastes")
    write_parquet(bought.join(customers, "Customer").join(styles, "Style").select("customer_no", "style_no", "taste", "held"), path)
    tastes = read_parquet(spark, path).withColumns({c: F.col(c).cast("int") for c in ("customer_no", "style_no")})
    if tastes.isEmpty():
        return spark.createDataFrame([], "Customer string, rank_no int, Style string, Score double")
    model = ALS(
        userCol="customer_no", itemCol="style_no", ratingCol="taste", implicitPrefs=True, rank=rank, alpha=20.0, regParam=0.5, seed=seed
    ).fit(tastes)

    # A customer's best styles include those they hold, so whoever holds more gets a longer list before these
    # are taken out.  Customers are taken by size, doubling, so that one large buyer lengthens no other's list.
    doubling = F.ceil(F.log2(F.col("held") + 1)).cast("int")
    sized = tastes.select("customer_no", doubling.alias("size")).distinct()
    lists = None
    for size in sorted(row[0] for row in sized.select("size").distinct().collect()):
        part = model.recommendForUserSubset(sized.where(F.col("size") == size), k + 2**size)
        lists = part if lists is None else lists.unionAll(part)
    each = lists.select("customer_no", F.inline("recommendations")).join(tastes, ["customer_no", "style_no"], "left_anti")
    place = F.row_number().over(Window.partitionBy("customer_no").orderBy(F.desc("rating"), "style_no"))
    best = each.withColumn("rank_no", place).where(F.col("rank_no") <= k)
    named = best.join(customers.select("Customer", "customer_no"), "customer_no").join(styles, "style_no")
    return named.select("Customer", F.col("rank_no").cast("int"), "Style", F.col("rating").cast("double").alias("Score"))
