"""Estimate the chance that a todo gets completed, from its title and its owner.

The log-odds are a sum of two parts. A logistic regression on the title's hashed words has a fixed
size and scores rows where they lie. Owners are too many for a weight vector, so their part is a
table: how much more often each completes than the titles suggest, shrunk towards 0.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmill.operators.joins import salted_join
from feedmill.storage.warehouse import Warehouse

MODEL_TABLE = "todo_completion_model"

_WORD_BUCKETS = 1 << 16
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The precisions of the normal priors on a word's weight and on an owner's effect.
_WORD_PRIOR, _OWNER_PRIOR = 8.0, 1.5
# The loss is strictly convex, so the fit is left to end on its tolerance.
_UNLIMITED = 2**31 - 1


def train_completion_model(todos: DataFrame, warehouse: Warehouse) -> None:
    """Learn from the todos whose state is known, and publish the model for later scoring."""
    label = F.col("completed").cast("double").alias("label")
    known = _with_word_features(todos.filter(F.col("completed").isNotNull()))
    examples = known.select("user_id", "features", label).persist()
    try:
        with warehouse.files.new_folder(
            f"{warehouse.root}/models/{MODEL_TABLE}-"
        ) as path:
            words = _fit_word_model(examples, path)
            expected = _sigmoid(F.col("_log_odds"))
            surprise = F.sum(F.col("label") - expected)
            weight = F.sum(expected * (1 - expected))
            owners = (
                _with_log_odds(examples.filter(F.col("user_id").isNotNull()), words)
                .groupBy("user_id")
                .agg((surprise / (weight + _OWNER_PRIOR)).alias("owner_effect"))
            )
            warehouse.replace(
                MODEL_TABLE, owners, {"word_model": path if words else None}
            )
    finally:
        examples.unpersist()


def score_todos(todos: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``probability`` from the stored model. It depends on title and owner alone.

    Unseen or missing words and owners add nothing, and a model without training rows says 0.5.
    """
    model = warehouse.require(MODEL_TABLE)
    path = model.notes["word_model"]
    words = LogisticRegressionModel.load(path) if path else None
    by_title = _with_log_odds(_with_word_features(todos), words).select(
        *todos.columns, "_log_odds"
    )
    scored = salted_join(
        by_title, warehouse.read_version(model), "user_id", "user_id", "left"
    )
    log_odds = F.col("_log_odds") + F.coalesce("owner_effect", F.lit(0.0))
    return scored.select(*todos.columns, _sigmoid(log_odds).alias("probability"))


def _fit_word_model(examples: DataFrame, path: str) -> LogisticRegressionModel | None:
    """Fit and save the word model.

    It is returned as loaded, because a fresh model holds on to the session, which tasks can't take.
    """
    count = examples.count()
    if not count:
        return None
    regression = LogisticRegression(
        family="binomial",
        regParam=_WORD_PRIOR / count,
        standardization=False,
        maxIter=_UNLIMITED,
        tol=1e-4,
    )
    regression.fit(examples).save(path)
    return LogisticRegressionModel.load(path)


def _with_word_features(todos: DataFrame) -> DataFrame:
    splitter = RegexTokenizer(
        inputCol="_text", outputCol="_words", pattern=_WORD_PATTERN, gaps=False
    )
    hasher = HashingTF(
        inputCol="_words", outputCol="features", numFeatures=_WORD_BUCKETS, binary=True
    )
    texts = todos.withColumn("_text", F.coalesce("title", F.lit("")))
    return hasher.transform(splitter.transform(texts))


def _with_log_odds(rows: DataFrame, words: LogisticRegressionModel | None) -> DataFrame:
    if words is None:
        return rows.withColumn("_log_odds", F.lit(0.0))
    return words.transform(rows).withColumn(
        "_log_odds", vector_to_array("rawPrediction")[1]
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
