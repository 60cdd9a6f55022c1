"""Predict each incident's root-cause category from its description."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from netweft.functions.times import timestamp
from netweft.plans.staging.models import Staged

DEFAULT_TEST_FROM = datetime(2024, 3, 30)

# Feature hashing bounds the model size regardless of vocabulary size.
_NUM_HASH_FEATURES = 2**15
# Keep smoothing small: it applies to every hash bucket, and most are empty.
_SMOOTHING = 0.05


def tokenize_description(description: Column | str) -> Column:
    """Extract the distinct lowercase words from the full text, in any Unicode script.

    Tokens containing a digit are dropped, as they denote a device or quantity, not a fault type.
    """
    text = lower(coalesce(description, lit("")))
    cleaned_text = regexp_replace(text, r"(?<!\S)[^\s\d]*+\d\S*+", " ")
    return array_distinct(regexp_extract_all(cleaned_text, lit(r"\p{L}+"), 0))


def root_cause_classifier(
    spark: SparkSession,
    source_dir: str,
    *,
    test_from: datetime = DEFAULT_TEST_FROM,
    max_categories: int = 200,
) -> DataFrame:
    """Fit naive Bayes on labelled tickets opened before `test_from`, and classify every ticket.

    The remaining labelled tickets form the test set. With no training data, the prediction and
    confidence are null. The model needs 256 kB per category in a single process, so exceeding
    `max_categories` (e.g. when the field contains free text) raises ValueError.
    """
    category_col = "root_cause_category"
    split = (
        when(col(category_col).isNull(), "unlabelled")
        .when(col("opened_ts") < timestamp(test_from), "train")
        .otherwise("test")
    )
    tickets = Staged.open(spark, source_dir).incidents.select(
        "incident_number",
        split.alias("split"),
        category_col,
        tokenize_description("short_description").alias("words"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    examples = hashing_tf.transform(tickets)
    train = examples.where(col("split") == "train")
    n_categories = train.select(category_col).distinct().count()
    if n_categories > max_categories:
        raise ValueError(
            f"{n_categories} root-cause categories are more than {max_categories}"
        )
    if not n_categories:
        predictions = examples.withColumn(
            "predicted_category", lit(None).cast("string")
        )
        confidence = lit(None).cast("double")
    else:
        label_indexer = StringIndexer(inputCol=category_col, outputCol="label").fit(
            train
        )
        model = NaiveBayes(smoothing=_SMOOTHING).fit(label_indexer.transform(train))
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(examples))
        confidence = array_max(vector_to_array(col("probability")))
    return predictions.select(
        "incident_number",
        "split",
        category_col,
        "predicted_category",
        confidence.alias("confidence"),
    )
