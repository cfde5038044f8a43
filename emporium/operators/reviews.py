"""Review text analysis: word frequencies per score, and comments that recur."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.measures import percent
from emporium.functions.text import NON_LETTERS


def review_term_counts(reviews: DataFrame) -> DataFrame:
    """Per (score, word): total appearances and number of reviews containing the word.

    Words are the maximal runs of Unicode letters, each lower-cased.

    Words are counted per review first, so the second aggregation sees one
    row per (review, word); both aggregations combine partially before
    their shuffles, which keeps very common words cheap.
    """
    pieces = (reviews
              .where(F.col("review_comment_message") != "")
              .select("review_id", "order_id", "review_score",
                      F.explode(F.split("review_comment_message", NON_LETTERS)).alias("_piece"))
              .where(F.col("_piece") != ""))
    per_review = (pieces.select("review_id", "order_id", "review_score",
                                F.lower("_piece").alias("word"))
                  .groupBy("review_score", "word", "review_id", "order_id")
                  .agg(F.count(F.lit(1)).alias("_n")))
    return (per_review.groupBy("review_score", "word")
            .agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")))


TWO_DAYS_SECONDS = 2 * 24 * 3600


def review_answer_delay(reviews: DataFrame) -> DataFrame:
    """Per review score: how soon reviews are answered after they are created.

    ``answered`` counts reviews with an answer time; ``mean_answer_days`` is
    their mean creation-to-answer time in days (unrounded);
    ``within_2_days_pct`` the share answered within two days, not before
    creation (2 decimals); ``answered_before_creation`` the impossible ones.
    """
    # Subtracting keeps the session's time zone, and its clock changes, out of it.
    delay = F.col("review_answer_timestamp") - F.col("review_creation_date")
    seconds = sum((F.extract(F.lit(unit), delay) * size for unit, size in
                   (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))), F.lit(0)).cast("long")
    timed = reviews.select("review_score", seconds.alias("_seconds"))
    answered = F.col("_seconds").isNotNull()
    return (timed.groupBy("review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count_if(answered).alias("answered"),
                 (F.avg("_seconds") / F.lit(86400.0)).alias("mean_answer_days"),
                 F.count_if(F.col("_seconds").between(0, TWO_DAYS_SECONDS)).alias("_quick"),
                 F.count_if(F.col("_seconds") < 0).alias("answered_before_creation"))
            .select("review_score", "reviews", "answered", "mean_answer_days",
                    percent(F.col("_quick"), F.col("answered"), 2).alias("within_2_days_pct"),
                    "answered_before_creation")
            .orderBy("review_score"))


def repeated_comments(reviews: DataFrame) -> DataFrame:
    """Comments found on at least two orders, with their number of reviews and orders.

    Comments are the same if they differ only in case and white space. Only a hash of
    each comment is shuffled to find those that recur; the full text follows for these alone.
    """
    comment = F.trim(F.regexp_replace(F.lower("review_comment_message"), "[ \\t\\r\\n]+", " "))
    written = reviews.select("order_id", comment.alias("comment")).where(F.col("comment") != "")
    hashed = written.withColumn("_hash", F.xxhash64("comment"))
    recurring = (hashed.groupBy("_hash").agg(F.min("order_id").alias("_low"), F.max("order_id").alias("_high"))
                 .where("_low <> _high").select("_hash"))
    # Counted per order first, so that a comment on very many orders is summed before it shuffles.
    return (hashed.join(recurring, "_hash", "left_semi")
            .groupBy("comment", "order_id").agg(F.count(F.lit(1)).alias("_reviews"))
            .groupBy("comment").agg(F.sum("_reviews").alias("reviews"), F.count(F.lit(1)).alias("orders"))
            .where("orders >= 2"))
