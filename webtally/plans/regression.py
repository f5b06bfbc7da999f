"""Revenue regression: predict a session's transaction revenue from its measures.

One row per session (visitor and visit) with the imputed time on site,
pageviews and quality as features and the session's transaction revenue as
the target. Features are standardized and fitted by least squares with Spark
ML. The train/test split hashes the session key, so it is the same on every
run and on recomputation after a lost executor.
"""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webtally.operators.cleaning import clean_sessions, impute_zero_with_mean
from webtally.sources.sessions import type_sessions
from webtally.sources.tables import read_table
from webtally.sources.workspace import run_folder, write_parquet

FEATURES = ("timeOnSite", "pageviews", "sessionQualityDim")
TARGET = "totalTransactionRevenue"


def session_features(clean: DataFrame) -> DataFrame:
    """One row per session: mean imputed measures and the session's revenue (its largest row value)."""
    imputed = impute_zero_with_mean(clean)
    sessions = imputed.groupBy("fullVisitorId", "visitId").agg(
        *[F.avg(c).alias(c) for c in FEATURES], F.max(TARGET).alias(TARGET)
    )
    return sessions.dropna(subset=[*FEATURES, TARGET])


def split_sessions(sessions: DataFrame, test_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64("fullVisitorId", "visitId"), F.lit(100))
    return sessions.where(bucket >= test_percent), sessions.where(bucket < test_percent)


def fit_revenue_model(train: DataFrame):
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol=TARGET, solver="normal"),
    ])
    return pipeline.fit(train)


def evaluate(model, data: DataFrame, split: str) -> DataFrame:
    predicted = model.transform(data)
    rmse = RegressionEvaluator(labelCol=TARGET, metricName="rmse").evaluate(predicted)
    r2 = RegressionEvaluator(labelCol=TARGET, metricName="r2").evaluate(predicted)
    lr = model.stages[-1]
    spark = data.sparkSession
    return spark.createDataFrame(
        [(split, data.count(), float(rmse), float(r2), float(lr.intercept), [float(c) for c in lr.coefficients])],
        "split string, sessions bigint, rmse double, r2 double, intercept double, coefficients array<double>",
    )


def revenue_regression(clean: DataFrame, test_percent: int = 20) -> DataFrame:
    """Fit on the training sessions; report fit quality on both splits."""
    # Fitting and evaluation read the features several times.
    features = write_parquet(session_features(clean), run_folder(clean.sparkSession, "session_features"))
    train, test = split_sessions(features, test_percent)
    model = fit_revenue_model(train)
    return evaluate(model, train, "train").unionByName(evaluate(model, test, "test"))


def session_revenue_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_regression(clean_sessions(type_sessions(read_table(spark, source_dir, "web_sessions"))))
