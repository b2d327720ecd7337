"""Text features and out-of-fold predictions with Spark ML."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobstrata.functions.sharing import let
from jobstrata.storage.workspace import job_folder, materialise

NUM_FOLDS = 3
MAX_SPLIT_ATTEMPTS = 20
NUM_FEATURES = 1 << 16


def words(column: str) -> Column:
    """Tokenize a column into hashed lowercase words, stripping markup. Hashes are namespaced by column name."""
    plain_text = F.regexp_replace(
        F.lower(F.coalesce(column, F.lit(""))), "</?[a-z][^<>]*>", " "
    )
    tokens = F.regexp_extract_all(
        plain_text, F.lit(r"[\p{L}\p{Nd}][\p{L}\p{Nd}+#]*"), 0
    )
    return F.transform(tokens, lambda word: F.hash(F.lit(column), word))


def with_bigrams(tokens: Column) -> Column:
    """Append hashed bigrams to the tokens, so that "not remote" differs from "remote"."""

    def append_bigrams(unigrams: Column) -> Column:
        return F.concat(
            unigrams,
            F.zip_with(
                unigrams,
                F.slice(unigrams, 2, F.size(unigrams)),
                lambda a, b: F.hash(a, b),
            ),
        )

    return let(tokens, append_bigrams)


def cross_val_predict(
    examples: DataFrame,
    estimator_factory: Callable[[int], Estimator],
    prediction: Column,
    fallback: float | None,
    feature_slots: int = NUM_FEATURES,
    max_training_rows: int | None = None,
) -> DataFrame:
    """Add an out-of-fold ``predicted`` value to every example, from a model that was not trained on it.

    ``examples`` has a unique ``id``, an array of ``tokens`` and a nullable ``label``. Labelled rows are
    split into folds, each scored by a model trained on the others. ``estimator_factory`` builds the estimator
    for a given training row count, and ``fallback`` is used when there is no training data. Tokens
    are hashed into ``feature_slots`` features, so a model has that many weights per class.
    ``max_training_rows`` approximately caps each training set, sampling by a hash of the id.
    """
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=feature_slots, binary=True
    )
    features_df = materialise(hasher.transform(examples).drop("tokens"))
    fold, fold_sizes = _assign_folds(features_df)
    train_sizes = [
        sum(fold_sizes.values()) - fold_sizes.get(held_out, 0)
        for held_out in range(NUM_FOLDS)
    ]
    default_fold = train_sizes.index(max(train_sizes))
    model_dir = job_folder(examples.sparkSession)

    def fit_fold(held_out: int) -> Model | None:
        if not train_sizes[held_out]:
            return None
        sample_size = min(
            train_sizes[held_out], max_training_rows or train_sizes[held_out]
        )
        is_sampled = (
            F.pmod(F.xxhash64("id"), F.lit(train_sizes[held_out])) < sample_size
        )
        model = estimator_factory(sample_size).fit(
            features_df.filter((fold != held_out) & is_sampled)
        )
        # Save and reload to drop the training summary, which references the session and can fail task serialization.
        model.save(f"{model_dir}/fold-{held_out}")
        return type(model).load(f"{model_dir}/fold-{held_out}")

    with ThreadPoolExecutor(NUM_FOLDS) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(features_df.sparkSession)(fit_fold), i
            )
            for i in range(NUM_FOLDS)
        ]

    # Chain the models so that a single pass scores each row with the model for its fold.
    scored = features_df.withColumn("predicted", F.lit(fallback).cast("double"))
    for held_out, future in enumerate(futures):
        if model := future.result():
            predicted = F.when(
                F.coalesce(fold, F.lit(default_fold)) == held_out, prediction
            ).otherwise(F.col("predicted"))
            scored = model.transform(scored).select(
                *features_df.columns, predicted.alias("predicted")
            )
    return scored.drop("features")


def _assign_folds(df: DataFrame) -> tuple[Column, dict[int, int]]:
    """Return the fold expression for labelled rows and the fold sizes. Reseed if multiple rows all land in one fold."""
    for seed in range(MAX_SPLIT_ATTEMPTS):
        fold = F.when(
            F.col("label").isNotNull(),
            F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(NUM_FOLDS)),
        )
        fold_sizes = dict(df.filter(fold.isNotNull()).groupBy(fold).count().collect())
        if len(fold_sizes) != 1 or sum(fold_sizes.values()) == 1:
            break
    return fold, fold_sizes
