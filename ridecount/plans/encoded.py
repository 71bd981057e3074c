"""A linear forecast on one-hot features, as wide as the categories have values.

Each row is a sparse vector that names only the indicators it sets, and least
squares is fitted by iteration over the rows, so neither the vectors nor the fit
depend on how many stops or lines there are. The vocabulary is saved with the model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecount.functions import arrival_hour, flag_to_int, nan_to_null, to_count
from ridecount.operators.features import category_text
from ridecount.operators.sampling import split_train_test
from ridecount.operators.stats import fit_fill_scale
from ridecount.plans.forecasting import COUNT_SCHEMA, Forecast, save_fill_scale
from ridecount.plans.preparation import PLAIN_FEATURES, clean_training_rows
from ridecount.operators.evaluation import regression_metrics
from ridecount.schema import KEY, LABEL, ONE_HOT_COLUMNS
from ridecount.sources.csv_files import read_csv, write_csv, write_predictions

NUMERIC_FEATURES = [*PLAIN_FEATURES, "arrival_is_estimated", "arrival_hour", "arrival_hour^2", "arrival_hour^3"]
# Each coefficient is held back as if this many more rows had shown no effect, so that a stop with few rows counts little.
PRIOR_ROWS = 50


def encoded_frame(df: DataFrame) -> DataFrame:
    """Key, label, the numeric features as doubles (NaN as NULL) and the categories as text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    hour = arrival_hour(F.col("arrival_time")).cast("double")
    numbers: dict[str, Column] = {c: nan_to_null(F.col(c).cast("double")) for c in PLAIN_FEATURES}
    numbers["arrival_is_estimated"] = flag_to_int("arrival_is_estimated", types["arrival_is_estimated"]).cast("double")
    numbers |= {"arrival_hour": hour, "arrival_hour^2": hour * hour, "arrival_hour^3": hour * hour * hour}
    return df.select(KEY, F.col(LABEL).cast("double").alias(LABEL), *[value.alias(name) for name, value in numbers.items()],
                     *[category_text(F.col(c), types[c]).alias(c) for c in ONE_HOT_COLUMNS])


def fit_encoded(train: DataFrame, prior_rows: float = PRIOR_ROWS) -> PipelineModel:
    """Vocabulary, encoding and least squares on an ``encoded_frame`` with scaled numbers and without missing ones.

    Values that the training rows lack, and NULL, set no indicator.
    """
    texts, codes, flags = ([f"{prefix}{c}" for c in ONE_HOT_COLUMNS] for prefix in ("", "_code_", "_flags_"))
    return Pipeline(stages=[
        StringIndexer(inputCols=texts, outputCols=codes, stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=codes, outputCols=flags, dropLast=True),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, *flags], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=LABEL, predictionCol="_raw", solver="l-bfgs",
                         regParam=prior_rows / max(train.count(), 1), elasticNetParam=0.0, standardization=False, maxIter=100),
    ]).fit(train)


def coefficients(model: PipelineModel, spark) -> DataFrame:
    """``(feature, coefficient)`` of a fitted encoding; numbers count in standard deviations, and indicators are named
    ``{column}_{value}``."""
    indexer, linear = model.stages[0], model.stages[-1]
    names = NUMERIC_FEATURES + [f"{c}_{value}" for c, values in zip(ONE_HOT_COLUMNS, indexer.labelsArray) for value in values]
    rows = [("intercept", float(linear.intercept)), *zip(names, linear.coefficients.toArray().tolist())]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def encoded_forecast(df: DataFrame, output_dir: str, test_size: float = 0.25, seed: int = 30, prior_rows: float = PRIOR_ROWS) -> Forecast:
    """Held-out counts from a linear model on the one-hot and hour features of the preparation job.

    Training rows are cleaned as there; test rows all stay, with missing numbers filled by training means. The
    fitted pipeline, a coefficient per feature, the predictions (CSV) and the metrics are written.
    """
    spark = df.sparkSession
    split = split_train_test(df, KEY, test_size, seed)
    cleaned = clean_training_rows(split.where(~F.col("is_test")).drop("is_test"))
    encoded_frame(cleaned).write.parquet(f"{output_dir}/train")
    train = spark.read.parquet(f"{output_dir}/train")
    stats = fit_fill_scale(train, NUMERIC_FEATURES)
    model = fit_encoded(stats.fill_and_scale(train), prior_rows)
    model.write().save(f"{output_dir}/model")
    save_fill_scale(stats, f"{output_dir}/fill_scale", spark)
    write_csv(coefficients(model, spark), f"{output_dir}/coefficients.csv")
    test = stats.fill_and_scale(encoded_frame(split.where("is_test")))
    model.transform(test).select(KEY, LABEL, to_count("_raw").alias("count")).write.parquet(f"{output_dir}/scored")
    scored = spark.read.parquet(f"{output_dir}/scored")
    write_predictions(scored.select(KEY, F.col("count").alias(LABEL)), f"{output_dir}/predicted_passengers_up.csv")
    predictions = read_csv(spark, f"{output_dir}/predicted_passengers_up.csv", COUNT_SCHEMA)
    metrics = regression_metrics(scored, LABEL, "count").first().asDict()
    return Forecast(predictions, metrics, output_dir, seed, [*NUMERIC_FEATURES, *ONE_HOT_COLUMNS])
