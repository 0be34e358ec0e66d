"""Registration-delay forecasting and deadline-breach classification with Spark ML.

Features are the equipment type, state, transport mode, customer and
delivery month.  They are hashed into a fixed-width sparse vector
(``FeatureHasher``), so the model width does not grow with the number of
customers; training and scoring are distributed ``pyspark.ml`` jobs.
Quality is measured by fitting on 80% of the rows and scoring the other
20%, chosen by a hash of the registration id (deterministic, no sampling
pass); the forecasts themselves come from a refit on every row, and the
held-out error is reported beside each of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldtrace.session import materialize

FEATURES = ["equipamento", "uf", "modal", "cliente", "mes"]
HASH_WIDTH = 1 << 12
TEST_PERCENT = 20


def held_out(df: DataFrame, key: str) -> DataFrame:
    """Add ``_test``: a deterministic 20% hold-out chosen by hashing ``key``."""
    return df.withColumn("_test", F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(TEST_PERCENT))


def _hasher() -> FeatureHasher:
    return FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASH_WIDTH, categoricalCols=FEATURES)


def delay_model(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit days-to-registration on ``train`` (with ``dias``) and forecast ``score``.

    Adds ``dias_previstos``, ``rmse_teste`` (held-out error) and
    ``rmse_base`` (error of predicting the training mean) to ``score``.
    """
    data = materialize(
        held_out(train.filter(F.col("dias").isNotNull()), "order_item_id").withColumn("dias", F.col("dias").cast("double")),
        "delay_training",
    )
    fit_rows = data.filter(~F.col("_test"))
    test_rows = data.filter(F.col("_test"))
    pipeline = Pipeline(stages=[_hasher(), LinearRegression(featuresCol="features", labelCol="dias", regParam=0.1)])
    ev = RegressionEvaluator(labelCol="dias", predictionCol="prediction", metricName="rmse")
    rmse = ev.evaluate(pipeline.fit(fit_rows).transform(test_rows))
    mean = fit_rows.agg(F.avg("dias")).first()[0] or 0.0
    base = ev.evaluate(test_rows.withColumn("prediction", F.lit(float(mean))))
    model = pipeline.fit(data)
    out = model.transform(score).withColumnRenamed("prediction", "dias_previstos")
    return out.drop("features").withColumn("rmse_teste", F.lit(float(rmse))).withColumn("rmse_base", F.lit(float(base)))


def breach_classifier(train: DataFrame, score: DataFrame) -> DataFrame:
    """Fit P(outside the deadline) on ``train`` (with ``fora``) and score ``score``.

    Adds ``prob_fora``, ``previsto_fora`` and the held-out ``auc_teste``.
    """
    data = materialize(held_out(train, "order_item_id").withColumn("fora", F.col("fora").cast("double")), "breach_training")
    fit_rows = data.filter(~F.col("_test"))
    test_rows = data.filter(F.col("_test"))
    pipeline = Pipeline(stages=[_hasher(), LogisticRegression(featuresCol="features", labelCol="fora", regParam=0.05)])
    evaluator = BinaryClassificationEvaluator(labelCol="fora", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(pipeline.fit(fit_rows).transform(test_rows))
    out = pipeline.fit(data).transform(score)
    return out.select(
        *score.columns,
        vector_to_array(F.col("probability"))[1].alias("prob_fora"),
        (F.col("prediction") == 1.0).alias("previsto_fora"),
    ).withColumn("auc_teste", F.lit(float(auc)))
