import datetime

import numpy as np

from ordermart.operators import models
from ordermart.plans.gold import cleaned_lines


def test_loss_classifier_held_out_auc(spark, data_dir):
    rows = models.loss_training_rows(cleaned_lines(spark, data_dir)).checkpoint()
    latest = rows.agg({"order_year": "max"}).first()[0]
    model = models.fit_loss_classifier(rows, latest)
    scored = models.score_loss(model, rows)
    assert scored.count() == rows.select("row_id").distinct().count()
    assert models.held_out_auc(scored, latest) >= 0.85


def test_clusters_and_forecast_shapes(spark, small_dir):
    silver = cleaned_lines(spark, small_dir)
    clusters = models.customer_behaviour_clusters(silver, k=3)
    assert clusters.count() == silver.filter("customer_id is not null and order_date is not null").select("customer_id").distinct().count()
    assert {r["cluster"] for r in clusters.select("cluster").distinct().collect()} <= {0, 1, 2}
    fc = models.monthly_revenue_forecast(silver)
    series = silver.filter("order_date is not null").select("region", "category").distinct().count()
    assert fc.count() == 3 * series
    churn = models.customer_churn_model(silver).collect()
    assert churn and all(0.0 <= r["p_no_order_180d"] <= 1.0 for r in churn)


def test_every_series_is_forecast_after_the_latest_month(spark):
    lines = spark.createDataFrame(
        [("WEST", "Toys", datetime.date(2024, m, 1), 100.0) for m in range(1, 13)] + [("EAST", "Toys", datetime.date(2024, 3, 1), 50.0)],
        "region string, category string, order_date date, sales double",
    )
    got = {(r["region"], r["order_year_month"]): r["forecast_revenue"] for r in models.monthly_revenue_forecast(lines).collect()}
    assert set(got) == {(region, f"2025-{m:02d}") for region in ("WEST", "EAST") for m in (1, 2, 3)}
    assert got["WEST", "2025-01"] == 100.0
