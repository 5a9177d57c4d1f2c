"""Models: held-out accuracy on made-up rows with a planted signal, and runs on the samples."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from salesmart import runs
from salesmart.plans.cleaning import PLATFORMS
from salesmart.plans.models import cancellation_risk_model, sku_price_clusters
from salesmart.sources.feeds import ORDER_LINE_COLUMNS


def _made_up_lines(n: int = 4000):
    # Invented order lines: merchant-fulfilled expedited lines are usually cancelled.
    rng = random.Random(3)
    out = []
    for i in range(n):
        merchant = rng.random() < 0.5
        expedited = rng.random() < 0.5
        p = 0.8 if merchant and expedited else 0.1
        row = {c: None for c in ORDER_LINE_COLUMNS}
        row.update(
            row_no=str(i), order_id=f"o{i // 2}", sku=f"S-{i % 50}",
            status="Cancelled" if rng.random() < p else "Shipped",
            fulfilment="Merchant" if merchant else "Amazon",
            sales_channel="Marketplace", ship_service_level="Expedited" if expedited else "Standard",
            category=rng.choice(["Set", "Kurta", "Top"]), size=rng.choice(["S", "M", "L"]),
            style=f"ST{i % 20}", b2b=rng.choice(["True", "False", None]),
        )
        out.append(row)
    return out


def test_cancellation_model_learns_planted_signal(spark):
    schema = ", ".join(f"{c} string" for c in ORDER_LINE_COLUMNS)
    raw = spark.createDataFrame(_made_up_lines(), schema)
    scored = cancellation_risk_model(raw)
    held = scored.where("held_out").selectExpr("cast(Cancelled as double) as label", "Cancel_Probability as p")
    held = held.withColumn("raw", array_to_vector(F.array(F.lit(0.0) - F.col("p"), F.col("p"))))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label").evaluate(held)
    assert auc > 0.75
    assert scored.count() == 4000


def test_cancellation_model_on_sample(spark, small_folder):
    scored = runs.cancellation_risk_model(spark, small_folder)
    rows = scored.collect()
    assert len(rows) == runs.latest_order_line_status(spark, small_folder).count()
    assert all(0.0 <= r["Cancel_Probability"] <= 1.0 for r in rows)


def test_price_clusters_recover_planted_groups(spark):
    # Invented listings in three price bands, one price missing now and then.
    rng = random.Random(5)
    rows = []
    for g, level in enumerate([400, 1500, 4000]):
        for j in range(30):
            prices = [int(level * rng.uniform(0.95, 1.05)) for _ in PLATFORMS]
            if j % 7 == 0:
                prices[j % len(PLATFORMS)] = None
            rows.append((str(len(rows)), f"G{g}-{j}", *prices))
    schema = "index string, Sku string, " + ", ".join(f"`{p}` int" for p in PLATFORMS)
    pricing = spark.createDataFrame(rows, schema)
    got = sku_price_clusters(pricing, k=3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["Sku"].split("-")[0], set()).add(r["cluster"])
    assert all(len(c) == 1 for c in by_group.values())
    assert len({next(iter(c)) for c in by_group.values()}) == 3


def test_price_clusters_on_sample(spark, small_folder):
    got = runs.sku_price_clusters(spark, small_folder).collect()
    assert got and all(0 <= r["cluster"] < 6 for r in got)
