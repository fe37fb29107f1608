import datetime as dt
import random

from headroom.plans.model import exposure_forecast, fit_ccf_model, fit_position_model, out_of_time_validation


def test_model_beats_the_mean_and_stays_in_range(spark, scratch_dir):
    rnd = random.Random(11)
    rows = []
    for i in range(200):
        limit = rnd.choice([500.0, 1000.0, 2000.0])
        balance = rnd.uniform(0, limit)
        ccf = min(2.0, max(0.0, 0.2 + 0.6 * balance / limit + rnd.gauss(0, 0.05)))
        rows.append((f"u{i}", "OD" if i % 2 else "RP_1", "dpd_90_date", "2024-06-30", "2024-01-01 00:00:00",
                     limit, balance if i % 17 else None, ccf if i % 23 else 3.5))
    df = spark.createDataFrame(rows, "user_id string, product string, default_reason string, d string, r string, "
                                     "limit double, balance double, ccf double")
    df = df.selectExpr("user_id", "product", "default_reason", "cast(d as date) as default_date",
                       "cast(r as timestamp_ntz) as reference_date", "limit", "balance",
                       "balance / limit as avg_utilization_0m", "ccf")
    result = fit_ccf_model(df, model_path=f"{scratch_dir}/model")
    preds = result.predictions.collect()
    assert len(preds) == sum(1 for r in rows if r[-1] <= 2)
    assert all(0.0 <= p["predicted_ccf"] <= 2.0 for p in preds)
    assert result.training_mse <= result.baseline_mse


def test_later_defaults_do_not_influence_the_model_that_predicts_them(spark):
    rnd = random.Random(12)
    rows = [(f"u{i}", dt.date(2024, 9, 30) if i % 3 else dt.date(2024, 10, 1), 1000.0, b := float(rnd.randrange(0, 1000, 50)), b / 1000, b / 2000)
            for i in range(90)]
    schema = "user_id string, default_date date, limit double, balance double, avg_utilization_0m double, ccf double"
    predict = lambda some: {r["user_id"]: (r["predicted_ccf"], r["baseline_ccf"]) for r in out_of_time_validation(
        spark.createDataFrame(some, schema), dt.date(2024, 9, 30)).collect()}
    every = predict(rows)
    assert len(every) == 30 and {u: p for u, p in every.items() if u != "u0"} == predict(rows[1:])
    assert not predict([r for r in rows if r[1].month == 10])
    model = fit_position_model(spark.createDataFrame(rows, schema))
    forecast = exposure_forecast(model, spark.createDataFrame(rows, schema)).collect()
    assert all(r["predicted_ead"] >= r["balance"] and 0 <= r["predicted_ccf"] <= 2 for r in forecast)
