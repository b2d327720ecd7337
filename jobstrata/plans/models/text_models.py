"""Imputation of missing posting fields from text. All predictions are out-of-sample."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobstrata.functions import pay
from jobstrata.operators.dedupe import last_per_key
from jobstrata.operators.learning import cross_val_predict, with_bigrams, words
from jobstrata.operators.quantiles import interpolated_percentile, rank_values
from jobstrata.operators.salting import fits_broadcast, lookup
from jobstrata.schemas import DELIVERY_ORDER
from jobstrata.sources.json_files import latest_adverts
from jobstrata.sources.tables import read_table
from jobstrata.storage.workspace import materialise

MAX_ITERATIONS = 20

# L2 regularisation strength, as a number of pseudo-observations in which a token has no effect.
PRIOR_ROWS = 3.0

# Clip log predictions to this bound so that exp() cannot overflow a double.
MAX_LOG_VALUE = 700.0


def salary_estimate(
    spark: SparkSession, data_dir: str, outlier_scale: float = 1.5
) -> DataFrame:
    """Estimate each Gold job's salary from its text, as a multiple of the median salary in its currency.

    A ridge regression is fitted to the log of that index on all jobs with a valid salary. It is a one-step
    M-estimate starting from the median, with a bounded loss that limits the influence of monthly pay, hourly pay
    and typos: a log index with magnitude ``outlier_scale`` is down-weighted by half.
    """
    jobs = read_table(spark, data_dir, "jobs_gold").withColumns(
        {"currency": pay.currency(), "pay": F.when(pay.is_priced(), pay.midpoint())}
    )
    ranked = rank_values(jobs.filter(F.col("pay").isNotNull()), ["currency"], "pay")
    medians = materialise(
        ranked.groupBy("currency").agg(interpolated_percentile(50).alias("median"))
    )
    if fits_broadcast(medians):
        jobs = jobs.join(F.broadcast(medians), "currency", "left")
    else:
        jobs = lookup(jobs, medians, ["currency"], spread_by="id")

    salary_index = F.col("pay") / F.col("median")
    examples = jobs.select(
        "id",
        salary_index.alias("actual_index"),
        (
            F.log(salary_index) / (1 + F.pow(F.log(salary_index) / outlier_scale, 6))
        ).alias("label"),
        F.concat(
            *map(
                words, ("job_title", "job_description", "location_name", "company_name")
            )
        ).alias("tokens"),
    )
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(-MAX_LOG_VALUE)), F.lit(MAX_LOG_VALUE)
    )
    predictions = cross_val_predict(
        examples, _regressor, F.exp(clipped_prediction), fallback=1.0
    )
    return predictions.select(
        "id", "actual_index", F.col("predicted").alias("predicted_index")
    )


def remote_classifier(
    spark: SparkSession, data_dir: str, max_training_rows: int = 5_000_000
) -> DataFrame:
    """Predict the probability that each job is remote from its latest title, location and description.

    Every job is scored, and those labelled with ``has_remote`` are scored out-of-fold. Deliveries are deduplicated
    by job id. Each model trains on a sample capped at roughly ``max_training_rows`` jobs.
    """
    silver = read_table(spark, data_dir, "silver_jobs")
    deliveries = silver.select(
        "id", "title", "location", "description", "has_remote", *DELIVERY_ORDER
    )
    tokens = F.concat(
        words("title"), words("location"), with_bigrams(words("description"))
    )
    examples = last_per_key(deliveries, ["id"], DELIVERY_ORDER).select(
        "id",
        "has_remote",
        F.col("has_remote").cast("double").alias("label"),
        tokens.alias("tokens"),
    )
    score = 1 - vector_to_array(F.col("probability"))[0]
    predictions = cross_val_predict(
        examples, _classifier, score, fallback=0.5, max_training_rows=max_training_rows
    )
    probability = F.col("predicted")
    return predictions.select(
        "id",
        "has_remote",
        probability.alias("remote_probability"),
        (probability >= 0.5).alias("predicted_remote"),
    )


def category_classifier(
    spark: SparkSession, data_dir: str, feature_slots: int = 1 << 14
) -> DataFrame:
    """Predict legacy feed categories from titles and descriptions, to classify adverts tagged ``unknown``.

    Labelled adverts also get out-of-fold predictions, so a mismatch can indicate an incorrect tag.
    Tokens are hashed into ``feature_slots`` features, and each model has that many coefficients per category.
    """
    latest = latest_adverts(
        read_table(spark, data_dir, "legacy_files"), "title", "description", "category"
    )
    adverts = materialise(
        latest.withColumn(
            "given_tag", F.nullif(F.col("category.tag"), F.lit("unknown"))
        )
    )
    known_tags = (
        StringIndexer(inputCol="given_tag", outputCol="label").fit(adverts).labels
    )
    tags = F.lit(known_tags).cast("array<string>")
    examples = adverts.select(
        "id",
        "given_tag",
        (F.array_position(tags, F.col("given_tag")) - 1.0).alias("label"),
        F.concat(with_bigrams(words("title")), words("description")).alias("tokens"),
    )
    predictions = cross_val_predict(
        examples,
        _classifier,
        F.col("prediction"),
        fallback=None,
        feature_slots=feature_slots,
    )
    predicted_tag = F.get(tags, F.col("predicted").cast("int"))
    return predictions.select(
        F.col("id").alias("advert_id"),
        "given_tag",
        predicted_tag.alias("predicted_tag"),
    )


def _classifier(rows: int) -> LogisticRegression:
    return LogisticRegression(
        regParam=PRIOR_ROWS / rows, standardization=False, maxIter=MAX_ITERATIONS
    )


def _regressor(rows: int) -> LinearRegression:
    return LinearRegression(
        regParam=PRIOR_ROWS / rows,
        standardization=False,
        solver="l-bfgs",
        maxIter=MAX_ITERATIONS,
    )
