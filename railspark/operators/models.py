"""Forecast models over stop outcomes, trained on stops before a cutoff.

Features are limited to what is known before the trip: station, train
category, line, planned platform, and hour and weekday of the planned time.

* Arrival delay is forecast by a conditional-median model with back-off: the
  median delay of the most specific feature group that has enough training
  stops, falling back to coarser groups and finally the global median.  The
  median is the loss-optimal point forecast for mean absolute error, and
  each group's median is a distributed ``percentile_approx`` aggregation.
* Cancellation probability is a Spark ML logistic regression over one-hot
  encoded features; its regularisation strength is chosen on a held-out
  part of the training stops by log loss, so features without signal are
  shrunk towards the base rate instead of fitting noise.

Both models are stored under a path so that scoring can run separately.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railspark.operators.joins import join_checked

DEFAULT_CUTOFF = datetime(2026, 4, 3, 0, 0)
FEATURES = ["station", "train_type", "line", "planned_platform", "hour", "weekday"]

# Back-off levels of the delay model, most specific first.
DELAY_LEVELS = [
    ["station", "line", "hour", "weekday"],
    ["station", "line", "hour"],
    ["station", "hour"],
    ["station", "line"],
    ["station"],
    ["line"],
    [],
]


def with_features(outcomes: DataFrame, time_col: Column) -> DataFrame:
    """Add the hour and weekday of the planned time, and the time itself as ``t``."""
    return outcomes.withColumn("t", time_col).withColumns(
        {
            "hour": F.hour("t").cast("string"),
            "weekday": F.dayofweek("t").cast("string"),
        }
    )


def _level_name(level: list[str]) -> str:
    return "__".join(level) if level else "global"


class MedianDelayModel:
    """Median arrival delay per feature group with back-off to coarser groups."""

    def __init__(self, tables: dict[str, DataFrame], min_count: int):
        self.tables = tables
        self.min_count = min_count

    @staticmethod
    def fit(train: DataFrame, label: str = "arrival_delay", min_count: int = 20) -> "MedianDelayModel":
        tables = {}
        for level in DELAY_LEVELS:
            agg = train.groupBy(*level).agg(
                F.percentile_approx(label, 0.5, 10_000).cast("double").alias("median"),
                F.count(F.lit(1)).alias("n"),
            )
            if level:
                agg = agg.where(F.col("n") >= F.lit(min_count))
            tables[_level_name(level)] = agg
        return MedianDelayModel(tables, min_count)

    def save(self, path: str) -> "MedianDelayModel":
        spark = next(iter(self.tables.values())).sparkSession
        saved = {}
        for name, table in self.tables.items():
            table.write.mode("overwrite").parquet(f"{path}/{name}")
            saved[name] = spark.read.parquet(f"{path}/{name}")
        self.tables = saved
        return self

    @staticmethod
    def load(spark: SparkSession, path: str, min_count: int = 20) -> "MedianDelayModel":
        return MedianDelayModel(
            {_level_name(lv): spark.read.parquet(f"{path}/{_level_name(lv)}") for lv in DELAY_LEVELS},
            min_count,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_delay``: the median of the most specific matching group."""
        out = df
        picks = []
        for i, level in enumerate(DELAY_LEVELS):
            col = f"_m{i}"
            table = self.tables[_level_name(level)].select(*level, F.col("median").alias(col))
            if level:
                out = join_checked(out, table, level, "left")
            else:
                global_median = table.first()[col]
                out = out.withColumn(col, F.lit(global_median if global_median is not None else 0.0))
            picks.append(F.col(col))
        return out.withColumn("predicted_delay", F.coalesce(*picks)).drop(
            *[f"_m{i}" for i in range(len(DELAY_LEVELS))]
        )


def fit_delay_model(outcomes: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> MedianDelayModel:
    rows = with_features(outcomes, F.col("planned_arrival"))
    train = rows.where(
        (F.col("t") < F.lit(cutoff).cast("timestamp_ntz"))
        & F.col("arrival_delay").isNotNull()
        & ~F.col("arrival_canceled")
    )
    return MedianDelayModel.fit(train)


def forecast_delays(
    outcomes: DataFrame, model_path: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on stops before ``cutoff``, store the model, score stops at or after it."""
    model = fit_delay_model(outcomes, cutoff).save(model_path)
    rows = with_features(outcomes, F.col("planned_arrival"))
    test = rows.where(F.col("t") >= F.lit(cutoff).cast("timestamp_ntz"))
    return model.transform(test).select("stop_id", "predicted_delay")


REG_GRID = [0.01, 0.1, 0.3, 1.0]


def _encoding() -> Pipeline:
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in FEATURES],
        outputCols=[f"{c}_oh" for c in FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in FEATURES], outputCol="features")
    return Pipeline(stages=[*indexers, encoder, assembler])


def alike_stops(train: DataFrame, seed: int = 42) -> DataFrame:
    """Stops with the same features, label and part (a fifth is held out) as one row with their number."""
    drawn = train.withColumn("held_out", F.rand(seed) >= 0.8)
    return drawn.groupBy(*FEATURES, "label", "held_out").agg(F.count(F.lit(1)).cast("double").alias("stops"))


def _tuned_cancel_model(train: DataFrame) -> PipelineModel:
    """Fit on counted rows, which gives the same loss as the stops one by one."""
    alike = alike_stops(train).cache()
    encoding = _encoding().fit(alike)
    rows = encoding.transform(alike).select("features", "label", "held_out", "stops")
    # Each step of a fit is a job over these few rows: one task per core is enough.
    rows = rows.coalesce(train.sparkSession.sparkContext.defaultParallelism).cache()
    loss = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss", weightCol="stops")

    def fit(part: DataFrame, strength: float) -> LogisticRegressionModel:
        return LogisticRegression(weightCol="stops", regParam=strength, elasticNetParam=0.0, maxIter=50).fit(part)

    def held_out_loss(strength: float) -> float:
        return loss.evaluate(fit(rows.where(~F.col("held_out")), strength).transform(rows.where("held_out")))

    model = PipelineModel([*encoding.stages, fit(rows, min(REG_GRID, key=held_out_loss))])
    rows.unpersist()
    alike.unpersist()
    return model


def _cancel_rows(outcomes: DataFrame) -> DataFrame:
    rows = with_features(outcomes, F.coalesce("planned_departure", "planned_arrival"))
    rows = rows.where(F.col("t").isNotNull())
    filled = {c: F.coalesce(F.col(c), F.lit("<null>")) for c in FEATURES}
    return rows.withColumns(filled).withColumn(
        "label", (F.col("arrival_canceled") | F.col("departure_canceled")).cast("double")
    )


def cancellation_risk(
    outcomes: DataFrame, model_path: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Fit a logistic regression on stops before ``cutoff``; score the rest with ``p_cancel``."""
    rows = _cancel_rows(outcomes)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    model = _tuned_cancel_model(rows.where(F.col("t") < cut))
    model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    scored = model.transform(rows.where(F.col("t") >= cut))
    return scored.select("stop_id", vector_to_array("probability")[1].alias("p_cancel"))
