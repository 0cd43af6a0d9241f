"""Tests of the models against MLlib, against least squares, and on held-out orders."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from stormlane.models import eta, impact, late_risk, portable
from stormlane.models.moments import Moments, moments_of
from stormlane.models.training_data import (
    BASIC_FEATURES,
    TRAIN_CUTOFF,
    LABEL,
    SEGMENT_COLUMNS,
    WIDE_FEATURES,
    is_before,
)
from stormlane.plans.history import History
from stormlane.queries import predictions
from tests.support import (
    assert_same_rows,
    at,
    data_dir,
    make_df,
    collect_rows,
    run_named_sql,
    write_tables,
)

LABELED_ROWS_FILTER = "service_type IN ('3h', '5h') AND delay_min IS NOT NULL"
TRAINING_SCHEMA = {
    **dict.fromkeys(SEGMENT_COLUMNS, "string"),
    **dict.fromkeys((LABEL, *BASIC_FEATURES), "double"),
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def compliant(folder):
    return pd.DataFrame(run_named_sql(folder, "eta_features")).query(
        "sla_compliant == 1"
    )


def fit_least_squares(pdf, feature_cols):
    intercept, *weights = np.linalg.lstsq(
        np.c_[np.ones(len(pdf)), pdf[list(feature_cols)]], pdf[LABEL], rcond=None
    )[0]
    return intercept, weights


def rmse(pdf, feature_cols, intercept, weights):
    return math.sqrt(
        (
            (intercept + pdf[list(feature_cols)] @ np.array(weights) - pdf[LABEL]) ** 2
        ).mean()
    )


def trips(count, service_type="3h", context="normal", **overrides):
    """Generate training rows with a duration of 20 minutes plus 6 per kilometre, with Gaussian noise."""
    rng = random.Random(count)
    for _ in range(count):
        features = dict(
            zip(
                BASIC_FEATURES,
                (rng.uniform(1, 20), rng.uniform(0, 80), 0.1, 0, rng.randrange(2)),
            )
        )
        minutes = 20 + 6 * features["shipping_km"] + rng.gauss(0, 1)
        yield {
            "service_type": service_type,
            "context_segment": context,
            LABEL: minutes,
            **features,
            **overrides,
        }


def make_training_df(spark, rows):
    return make_df(spark, TRAINING_SCHEMA, rows).withColumn("sla_compliant", F.lit(1))


def test_segment_training_requires_fifty_rows_and_one_usable_row(spark):
    rows = [
        *trips(49, "3h", "flood_only"),
        *trips(50, "3h", "normal"),
        *trips(60, "5h", "flood_only", shipping_km=None),
        *trips(49, "5h", "normal", traffic_penalty=None),
        *trips(1, "5h", "normal"),
    ]
    undersized, sufficient, unusable, single_row = eta.train(
        make_training_df(spark, rows)
    ).segments
    assert (undersized.trained, undersized.row_count, undersized.intercept) == (
        False,
        49,
        None,
    )
    assert (unusable.trained, unusable.row_count, unusable.usable_rows) == (
        False,
        60,
        0,
    )
    assert sufficient.coefficients[0] == pytest.approx(
        6, abs=0.2
    ) and sufficient.coefficients[2:4] == [0, 0]
    assert (single_row.train_rows, single_row.test_rows, single_row.test_rmse) == (
        1,
        0,
        None,
    )
    assert (single_row.intercept, single_row.coefficients) == (rows[-1][LABEL], [0] * 5)


def test_split_ignores_row_order_and_rounding_and_keeps_duplicates_together(spark):
    rows = [*trips(2000), *list(trips(1)) * 1000]
    perturbed = [
        {**row, "flood_severity": math.nextafter(row["flood_severity"], 1)}
        for row in reversed(rows)
    ]
    forward, backward = (
        eta.train(make_training_df(spark, dataset)).trained[0]
        for dataset in (rows, perturbed)
    )
    assert (
        forward.test_rows == backward.test_rows
        and forward.test_rows % 1000 == pytest.approx(400, abs=60)
    )
    assert forward.coefficients == pytest.approx(backward.coefficients)


def test_held_out_outlier_raises_test_rmse_without_changing_split_or_fit(spark):
    candidates_df = eta.with_train_test_split(
        make_training_df(spark, trips(30, shipping_km=9000.0)), eta.BASIC_CONFIG
    )
    outlier = candidates_df.where("is_test").first().asDict()
    (baseline,) = eta.train(make_training_df(spark, trips(1000))).trained
    (with_outlier,) = eta.train(
        make_training_df(spark, [*trips(1000), outlier])
    ).trained
    assert (with_outlier.train_rows, with_outlier.test_rows) == (
        baseline.train_rows,
        baseline.test_rows + 1,
    )
    assert with_outlier.coefficients == pytest.approx(baseline.coefficients)
    assert baseline.test_rmse < 2 and with_outlier.test_rmse > 1000


def test_coefficients_are_numerically_stable_with_large_feature_mean(spark):
    training_df = make_training_df(spark, trips(500))
    original_coefs, shifted_coefs = (
        Moments.of(df.agg(moments_of(BASIC_FEATURES, LABEL)).first()[0]).fit()[1]
        for df in (
            training_df,
            training_df.withColumn("shipping_km", F.col("shipping_km") + 1e9),
        )
    )
    assert shifted_coefs == pytest.approx(original_coefs, abs=1e-5)


def test_published_model_gives_same_predictions_in_plain_spark(spark, tmp_path):
    df = make_training_df(spark, [*trips(300), *trips(5, shipping_km=None)])
    models = eta.train(df)
    for _ in range(2):
        portable.publish(spark, models, f"{tmp_path}/models")
    assert [path.name for path in (tmp_path / "models").iterdir()] == ["3h_normal"]
    loaded_model = PipelineModel.load(f"{tmp_path}/models/3h_normal")
    mllib_preds, eta_preds = np.array(
        loaded_model.transform(df)
        .select("prediction", models.trained[0].minutes({}))
        .collect()
    ).T
    assert len(mllib_preds) == 300 and mllib_preds == pytest.approx(eta_preds, abs=1e-9)

    df.write.parquet(f"{tmp_path}/orders")
    scored_df = loaded_model.transform(
        spark.readStream.schema(df.schema).parquet(f"{tmp_path}/orders")
    ).select("prediction")
    writer = scored_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    writer.start(f"{tmp_path}/scored").awaitTermination()
    assert sorted(
        row.prediction for row in spark.read.parquet(f"{tmp_path}/scored").collect()
    ) == sorted(mllib_preds)

    report = {
        row["model_name"]: row
        for row in collect_rows(
            portable.verify_published_models(models, f"{tmp_path}/models", df)
        )
    }
    train_df = eta.with_train_test_split(df, eta.BASIC_CONFIG).where("NOT is_test")
    assert report["3h_normal"]["feature_stds"][0] == pytest.approx(
        train_df.agg(F.stddev("shipping_km")).first()[0]
    )
    assert (
        report["3h_normal"]["skipped_rows"],
        report["3h_normal"]["avg_eta_min"],
    ) == (5, pytest.approx(eta_preds.mean()))
    assert (report["5h_normal"]["published"], report["5h_normal"]["scored_rows"]) == (
        False,
        None,
    )


def test_extreme_value_zeroes_only_the_affected_coefficient(spark):
    rows = [
        *trips(200),
        *trips(10, traffic_penalty=math.inf),
        *trips(11, flood_severity=-1e308),
    ]
    (model,) = eta.train(make_training_df(spark, rows)).trained
    assert model.coefficients[:3] == pytest.approx([6, 0, 0], abs=0.1)


def test_predictions_and_test_rmse_match_mllib_pipeline(spark, folder):
    features_df = predictions.eta_features(spark, folder)
    config = eta.BASIC_CONFIG
    reg_params = {"regParam": config.strength, "elasticNetParam": config.l1_share}
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(BASIC_FEATURES), outputCol="inputs"),
            StandardScaler(inputCol="inputs", outputCol="features", withMean=True),
            LinearRegression(labelCol=LABEL, tol=1e-14, maxIter=1000, **reg_params),
        ]
    )
    for model in eta.train(features_df).trained[:2]:
        segment_df = eta.with_train_test_split(features_df, config).where(
            model.applies(F.col("context_segment"))
        )
        mllib_model = pipeline.fit(segment_df.where("NOT is_test"))
        scored_df = mllib_model.transform(segment_df.where("is_test")).select(
            "prediction", model.minutes({}), LABEL
        )
        mllib_preds, eta_preds, labels = np.array(scored_df.collect()).T
        assert eta_preds == pytest.approx(mllib_preds, abs=1e-3)
        assert model.test_rmse == pytest.approx(
            math.sqrt(np.mean((eta_preds - labels) ** 2))
        )


def test_save_overwrites_models_and_load_restores_them(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        eta.EtaModels.load(spark, str(tmp_path))
    training_df = make_training_df(spark, trips(80))
    for config in (eta.BASIC_CONFIG, replace(eta.BASIC_CONFIG, fewest_rows=100)):
        models = eta.train(training_df, config)
        models.save(spark, str(tmp_path))
        assert eta.EtaModels.load(spark, str(tmp_path)) == models


def test_five_feature_models_are_close_to_least_squares(spark, folder, compliant):
    summary = collect_rows(predictions.train_eta_models(spark, folder))
    assert len(summary) == 4
    for model in summary:
        segment_pdf = compliant.groupby(list(SEGMENT_COLUMNS)).get_group(
            (model["service_type"], model["context_segment"])
        )
        weights = [model[f"coef_{name}"] for name in BASIC_FEATURES]
        assert_close_to_least_squares(model, segment_pdf, BASIC_FEATURES, weights)


def test_nine_feature_models_are_close_to_least_squares(spark, folder, compliant):
    rain_segment = np.where(compliant.is_heavy_rain == 1, "rain_only", "normal")
    segments = compliant.groupby(
        ["service_type", np.where(compliant.has_flood == 1, "flood_only", rain_segment)]
    )
    summary = collect_rows(predictions.train_eta_nine_features(spark, folder))
    assert len(summary) == 6
    for model in summary:
        segment_pdf = segments.get_group(
            (model["service_type"], model["context_segment"])
        )
        assert_close_to_least_squares(
            model, segment_pdf, WIDE_FEATURES, model["coefficients"]
        )


def assert_close_to_least_squares(model, pdf, feature_cols, weights):
    usable_pdf = pdf.dropna(subset=list(feature_cols))
    assert (model["row_count"], model["usable_rows"]) == (len(pdf), len(usable_pdf))
    assert model["train_rows"] + model["test_rows"] == len(usable_pdf)
    if len(usable_pdf) >= 1000:
        ols_rmse = rmse(
            usable_pdf, feature_cols, *fit_least_squares(usable_pdf, feature_cols)
        )
        assert (
            rmse(usable_pdf, feature_cols, model["intercept"], weights)
            <= 1.02 * ols_rmse
        )


def test_batch_scoring_uses_segment_model_or_falls_back_to_normal(spark, tables):
    summary = collect_rows(predictions.train_eta_models(spark, tables))
    models = {
        (model["service_type"], model["context_segment"]): model
        for model in summary
        if model["trained"]
    }
    required_cols = ("created_at", "shipping_distance", "traffic_congestion_index")
    scorable = [
        row
        for row in run_named_sql(tables, "fast_orders")
        if all(row[name] is not None for name in required_cols)
    ]
    scored = collect_rows(predictions.score_eta_batch(spark, tables))
    assert len(scored) == len(scorable)
    for row in scored:
        model = (
            models.get((row["service_type"], row["context_segment"]))
            or models[row["service_type"], "normal"]
        )
        minutes = model["intercept"] + sum(
            model[f"coef_{name}"] * row[name] for name in BASIC_FEATURES
        )
        assert (row["model_segment"], row["eta_min"]) == (
            model["context_segment"],
            pytest.approx(minutes),
        )


def test_scoring_falls_back_to_normal_model_then_to_null(spark, tables):
    scored_df = eta.score(
        History(spark, tables).features, eta.train(make_training_df(spark, trips(80)))
    )
    models_used = (
        scored_df.select("service_type", "model_segment", F.col("eta_min").isNotNull())
        .distinct()
        .collect()
    )
    assert set(map(tuple, models_used)) == {("3h", "normal", True), ("5h", None, False)}


def test_backtest_trains_only_on_earlier_months(spark, folder, compliant):
    usable_pdf = compliant.dropna(subset=list(BASIC_FEATURES))
    usable_pdf = usable_pdf.assign(
        month=usable_pdf.created_at.map(lambda ts: ts.date().replace(day=1))
    )
    results = {
        tuple(row.values())[:3]: row
        for row in collect_rows(predictions.eta_monthly_backtest(spark, folder))
    }
    for (service_type, context, month), test_pdf in usable_pdf.groupby(
        [*SEGMENT_COLUMNS, "month"]
    ):
        train_pdf = usable_pdf.query(
            "service_type == @service_type and context_segment == @context and month < @month"
        )
        if len(train_pdf) < 50:
            continue
        result = results.pop((service_type, context, month))
        sla_minutes = {"3h": 180, "5h": 300}[service_type]
        assert (result["train_rows"], result["test_rows"]) == (
            len(train_pdf),
            len(test_pdf),
        )
        assert result["static_rmse"] == pytest.approx(
            math.sqrt(((test_pdf[LABEL] - sla_minutes) ** 2).mean())
        )
        if len(train_pdf) >= 1000 and len(test_pdf) >= 100:
            ols_rmse = rmse(
                test_pdf, BASIC_FEATURES, *fit_least_squares(train_pdf, BASIC_FEATURES)
            )
            assert result["model_rmse"] == pytest.approx(ols_rmse, rel=0.01)
    assert not results


def test_baselines(spark, folder):
    pdf = pd.DataFrame(collect_rows(predictions.eta_baseline_models(spark, folder)))
    split_by_order = pdf.groupby("order_id", dropna=False).is_test
    assert (
        split_by_order.nunique().max() == 1
        and 0.17 < split_by_order.first().mean() < 0.23
    )
    train_pdf = pdf[~pdf.is_test]
    feature_cols = pdf.columns[2:7]
    assert rmse(train_pdf, ["linear_min"], 0, [1]) <= 1.001 * rmse(
        train_pdf, feature_cols, *fit_least_squares(train_pdf, feature_cols)
    )
    assert rmse(train_pdf, ["forest_min"], 0, [1]) <= train_pdf[LABEL].std(ddof=0)
    test_pdf = pdf[pdf.is_test]
    assert test_pdf.forest_min.rank().corr(test_pdf[LABEL].rank()) > 0.15


def test_late_risk_beats_base_rate_on_orders_after_cutoff(spark):
    folder = data_dir("sf0.1")
    labeled_df = History(spark, folder).features.where(LABELED_ROWS_FILTER)
    base_rate = (
        labeled_df.where(is_before(TRAIN_CUTOFF)).agg(F.avg("is_late")).first()[0]
    )
    scored_df = predictions.late_risk_model(spark, folder)
    metrics, baseline_metrics = map(
        late_risk.quality,
        (scored_df, scored_df.withColumn("late_probability", F.lit(base_rate))),
    )
    assert scored_df.count() == labeled_df.where(~is_before(TRAIN_CUTOFF)).count()
    assert (
        metrics["log_loss"] < baseline_metrics["log_loss"]
        and metrics["area_under_roc"] > 0.6
    )


def test_late_risk_has_no_label_leakage_and_is_saved(spark, tables, tmp_path):
    features_df = History(spark, tables).features
    relabeled_df = features_df.withColumn(
        "is_late", F.when(is_before(TRAIN_CUTOFF), F.col("is_late")).otherwise(1)
    )
    scored_df, rescored_df = (
        late_risk.train_and_predict(df, f"{tmp_path}/model")
        for df in (features_df, relabeled_df)
    )
    assert_same_rows(scored_df.drop("is_late"), rescored_df.drop("is_late"))
    assert (
        scored_df.where("late_probability > 0 AND late_probability < 1").count()
        == scored_df.count()
        > 0
    )
    test_df = (
        features_df.where(~is_before(TRAIN_CUTOFF))
        .where(LABELED_ROWS_FILTER)
        .withColumns(late_risk.build_risk_features())
    )
    assert_same_rows(
        late_risk.predict(late_risk.load(spark, f"{tmp_path}/model"), test_df).select(
            *scored_df.columns
        ),
        scored_df,
    )


def test_late_risk_is_null_without_training_data(spark, tmp_path):
    order = {
        "created_at": at(),
        "delivered_at": at(9),
        "expected_delivery_time": at(5),
        "service_type": "3h",
    }
    (row,) = collect_rows(
        predictions.late_risk_model(spark, write_tables(tmp_path, deliveries=[order]))
    )
    assert (row["is_late"], row["late_probability"]) == (1, None)


def test_promise_margins_cover_ninety_percent_of_orders_after_cutoff(spark):
    margins = collect_rows(predictions.eta_promise_margins(spark, data_dir("sf0.1")))
    assert [row["kept_rate"] for row in margins] == pytest.approx([0.9] * 4, abs=0.04)


def test_impact_weights_recover_synthetic_effects(spark):
    rng = random.Random(1)

    def make_trip():
        rain = rng.random()
        flood = rng.random()
        traffic = rng.random()
        km = rng.uniform(1, 9)
        service_type, base_minutes = rng.choice([("3h", 10), ("5h", 25)])
        minutes = (
            base_minutes
            * (1 + km)
            * math.exp(0.1 * rain + 0.3 * flood - 0.05 * traffic)
        )
        return dict(
            zip(
                schema,
                (
                    service_type,
                    20 * rain,
                    100 * flood,
                    10 * traffic,
                    1000 * km,
                    minutes,
                ),
            )
        )

    numeric_cols = (
        "prcp_mm",
        "flood_avg_severity",
        "traffic_congestion_index",
        "shipping_distance",
        LABEL,
    )
    schema = {"service_type": "string", **dict.fromkeys(numeric_cols, "double")}
    model = impact.fit_impact_model(
        make_df(
            spark, schema, [*(make_trip() for _ in range(2000)), {"service_type": "3h"}]
        )
    )
    assert model.weights == pytest.approx(
        {"rain": 0.25, "flood": 0.75, "traffic": 0}, abs=0.02
    )


def test_late_rate_increases_with_impact_score(spark, folder):
    scores_df = predictions.weather_impact_score(spark, folder)
    features_df = History(spark, folder).features
    assert (
        scores_df.where("impact_score BETWEEN 0 AND 100").count() == features_df.count()
    )
    outcomes_df = scores_df.join(features_df.select("order_id", "is_late"), "order_id")
    late_rates = dict(outcomes_df.groupBy("difficulty").avg("is_late").collect())
    assert late_rates["low"] < late_rates["moderate"] < late_rates["high"]
