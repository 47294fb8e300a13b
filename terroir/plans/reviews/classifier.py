"""Sentiment classifier trained on labelled reviews, used to score the rest without a hosted model."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terroir.functions.text import distinct_tokens
from terroir.operators.evaluation import spread
from terroir.plans.reviews.labels import NEGATIVE, POLAR_LABELS, POSITIVE

# Labelled documents whose id ends in one of these suffixes are held out as the test set.
TEST_ID_ENDINGS = ("0", "5")

# Tokens are hashed into this many features, so the model's size does not grow with the vocabulary.
_NUM_FEATURES = 2**17
# Strong smoothing prevents rare tokens, mostly place names, from dominating a prediction.
_SMOOTHING = 5.0


@dataclass(frozen=True)
class ClassifierReport:
    """Test set size and per-class recall."""

    test_documents: int
    positive_recall: float | None
    negative_recall: float | None


def with_split(documents: DataFrame) -> DataFrame:
    """Add a `split` column: `train` or `test` for positive and negative documents, `unlabelled` for the rest."""
    labelled_split = F.when(
        F.right("comment_id", F.lit(1)).isin(*TEST_ID_ENDINGS), "test"
    ).otherwise("train")
    is_labelled = F.col("sentiment").isin(*POLAR_LABELS)
    return documents.withColumn(
        "split", F.when(is_labelled, labelled_split).otherwise("unlabelled")
    )


def train(documents: DataFrame) -> PipelineModel:
    """Fit a naive Bayes classifier on the distinct tokens of positive and negative documents.

    Class weights are balanced so that the model does not favour the majority class.
    """
    label = (F.col("sentiment") == POSITIVE).cast("double")
    # Add one empty example per label so the model has both classes even if one is missing from the data.
    empty_examples = documents.sparkSession.range(2, numPartitions=1).select(
        F.array(), F.col("id").cast("double")
    )
    examples = (
        spread(documents)
        .select(distinct_tokens("text_fr").alias("words"), label.alias("label"))
        .union(empty_examples)
    )
    positive_count, total_count = documents.agg(
        F.count_if(label == 1) + 1, F.count("*") + 2
    ).first()
    class_weight = (
        total_count
        / 2
        / F.when(F.col("label") == 1, positive_count).otherwise(
            total_count - positive_count
        )
    )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    naive_bayes = NaiveBayes(smoothing=_SMOOTHING, weightCol="weight")
    return Pipeline(stages=[hashing_tf, naive_bayes]).fit(
        examples.withColumn("weight", class_weight)
    )


def classify(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `sentiment_label` and the two class probabilities, which depend only on the text and sum to one."""
    predictions = model.transform(
        documents.withColumn("words", distinct_tokens("text_fr"))
    )
    predictions = predictions.withColumn(
        "sentiment_pos", vector_to_array(F.col("probability"))[1]
    )
    positive_prob = F.col("sentiment_pos")
    output_columns = {
        "sentiment_label": F.when(positive_prob >= 0.5, POSITIVE).otherwise(NEGATIVE),
        "sentiment_neg": 1 - positive_prob,
    }
    return predictions.withColumns(output_columns).drop(
        "words", "features", "rawPrediction", "probability", "prediction"
    )


def evaluate(predictions: DataFrame) -> ClassifierReport:
    """Compute the document count and per-class recall on the `test` split."""
    is_correct = (F.col("sentiment_label") == F.col("sentiment")).cast("int")
    recalls = [
        F.avg(F.when(F.col("sentiment") == label, is_correct)) for label in POLAR_LABELS
    ]
    return ClassifierReport(
        *predictions.filter(F.col("split") == "test")
        .agg(F.count("*"), *recalls)
        .first()
    )
