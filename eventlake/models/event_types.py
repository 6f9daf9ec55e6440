"""Predict event types from attribute keys."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, map_keys, sort_array

from eventlake.functions.events import EVENT_TYPES, normalized_type
from eventlake.session import cached

# Feature hashing keeps the feature count fixed, regardless of how many distinct keys clients send.
_NUM_FEATURES = 2**12


def fit_type_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model that predicts ``label`` from the keys of ``data``.

    Trains on distinct key combinations, weighted by frequency. Returns None for empty input.
    """
    stages = [
        HashingTF(
            inputCol="keys",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        StringIndexer(inputCol="label", outputCol="class"),
        NaiveBayes(
            labelCol="class", weightCol="count", smoothing=0.001, probabilityCol=""
        ),
    ]
    with cached(
        labelled.groupBy(_attribute_keys().alias("keys"), "label").count()
    ) as combinations:
        if combinations.isEmpty():
            return None
        hashing_tf, indexer, classifier = (
            Pipeline(stages=stages).fit(combinations).stages
        )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_type", labels=indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])


def predict_types(events: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted_type``, defaulting to the first allowed type if ``model`` is None."""
    if model is None:
        return events.withColumn("predicted_type", lit(EVENT_TYPES[0]))
    predictions = model.transform(events.withColumn("keys", _attribute_keys()))
    return predictions.select(*events.columns, "predicted_type")


def suggest_types(events: DataFrame, train_before: datetime) -> DataFrame:
    """Train on events with a valid type before ``train_before`` and predict types for the rest.

    ``label`` holds the event's actual type, if valid, so later events serve as a holdout set.
    """
    labelled = events.withColumn("label", normalized_type())
    is_training = col("label").isNotNull() & (col("timestamp") < train_before)
    model = fit_type_model(labelled.filter(is_training))
    events_to_predict = labelled.filter(~coalesce(is_training, lit(False)))
    return predict_types(events_to_predict, model).drop("data")


def _attribute_keys() -> Column:
    return coalesce(sort_array(map_keys("data")), array().cast("array<string>"))
