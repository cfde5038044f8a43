"""A negative-review classifier learned from the reviews' own scores.

Scores 1-2 are negative and 4-5 positive; 3 is unlabelled but still scored.
Features are hashed unigrams and bigrams of the comment title and message,
weighted by inverse document frequency: hashing needs no vocabulary pass, so
the feature step is a per-row map, and IDF and logistic regression train as
distributed aggregations. Classes are weighted to equal total weight, so a
rare negative class is not drowned out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.text import NON_LETTERS

NUM_FEATURES = 1 << 16


def with_label(reviews: DataFrame) -> DataFrame:
    """Commented reviews with ``label`` 1.0 (score 1-2), 0.0 (score 4-5) or null."""
    score = F.col("review_score")
    return (reviews.where(F.col("review_comment_message") != "")
            .withColumn("label", F.when(score.isin(1, 2), 1.0).when(score.isin(4, 5), 0.0)))


def sentiment_pipeline() -> Pipeline:
    """Unfitted pipeline from review text columns to a negative-class probability."""
    return Pipeline(stages=[
        SQLTransformer(statement=(
            "SELECT *, concat_ws(' ', coalesce(review_comment_title, ''), "
            "review_comment_message) AS _text FROM __THIS__")),
        RegexTokenizer(inputCol="_text", outputCol="_words", pattern=NON_LETTERS, gaps=True,
                       toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
        LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_weight",
                           probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_prediction", regParam=0.01, maxIter=30),
    ])


def balanced(labelled: DataFrame) -> DataFrame:
    """Labelled rows with ``_weight`` giving each class the same total weight.

    The class counts form at most two rows (the label is 0 or 1), which are
    broadcast to the join.
    """
    everything = Window.partitionBy()
    per_class = (labelled.groupBy("label").agg(F.count(F.lit(1)).alias("_class_rows"))
                 .withColumn("_weight", F.sum("_class_rows").over(everything)
                             / (F.count(F.lit(1)).over(everything) * F.col("_class_rows"))))
    return labelled.join(F.broadcast(per_class.select("label", "_weight")), "label")


def train(reviews: DataFrame) -> PipelineModel:
    """Fit the pipeline on the labelled commented reviews."""
    labelled = with_label(reviews).where(F.col("label").isNotNull())
    return sentiment_pipeline().fit(balanced(labelled))


def train_stored(reviews: DataFrame, path: str) -> PipelineModel:
    """Fit the pipeline, store it at ``path`` (replacing what was there) and load it back.

    Score with the stored copy: a freshly fitted model keeps its training
    summary, which refers to the session and stops the scoring tasks from
    being serialised once the session has recorded observed metrics.
    """
    train(reviews).write().overwrite().save(path)
    return PipelineModel.load(path)


def score(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Every commented review with ``p_negative`` and ``predicted_negative``."""
    scored = model.transform(with_label(reviews).withColumn("_weight", F.lit(1.0)))
    p_negative = vector_to_array("_probability")[1]
    return scored.select("review_id", "order_id", p_negative.alias("p_negative"),
                         (F.col("_prediction") == 1.0).alias("predicted_negative"))


HELD_OUT_PERCENT = 30


def held_out(reviews: DataFrame, percent: int = HELD_OUT_PERCENT) -> Column:
    """True for the reviews kept out of training: a fixed hash of the review key.

    A hash rather than a random draw, so a rerun or a retried task puts each
    review on the same side.
    """
    return F.pmod(F.xxhash64("review_id", "order_id"), F.lit(100)) < percent


def evaluate(reviews: DataFrame, model_path: str, percent: int = HELD_OUT_PERCENT) -> DataFrame:
    """Train on the reviews outside the held-out share (stored at ``model_path``); measure both.

    One row per split ('train', 'held_out') over labelled commented reviews:
    rows, accuracy, and recall and precision of the negative class, each to
    4 decimals.
    """
    model = train_stored(reviews.where(~held_out(reviews, percent)), model_path)
    labelled = with_label(reviews).where(F.col("label").isNotNull()).select(
        "review_id", "order_id", "label",
        F.when(held_out(reviews, percent), "held_out").otherwise("train").alias("split"))
    scored = score(model, reviews).join(labelled, ["review_id", "order_id"])
    negative = F.col("label") == 1.0
    flagged = F.col("predicted_negative")
    hits = F.sum((negative & flagged).cast("long"))
    return (scored.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.round(F.avg((negative == flagged).cast("double")), 4).alias("accuracy"),
                 F.round(hits / F.sum(negative.cast("long")), 4).alias("negative_recall"),
                 F.round(hits / F.sum(flagged.cast("long")), 4).alias("negative_precision"))
            .orderBy("split"))
