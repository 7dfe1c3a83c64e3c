"""Model that predicts a photo's size from its description."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expm1,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    struct,
)

from stowbook.plans.combine import join_aggregate, union_by_name
from stowbook.plans.ordered import preceding
from stowbook.plans.scratch import materialize
from stowbook.plans.thresholds import MAX_WEIGHT

# Number of hash buckets for the word features.
WORD_BUCKETS = 1 << 16
SOLVER_ITERATIONS = 30
# Prior strengths: the photo count at which a word, or a whole description, gets 50% weight.
WORD_PRIOR = 1.0
DESCRIPTION_PRIOR = 10.0


@dataclass(frozen=True)
class SizeModel:
    """Bag-of-words regression of log size, blended with the median size per description.

    The regression dominates for rare or unseen descriptions. The more photos have exactly the
    same description, the closer the prediction moves to their median.
    """

    medians: DataFrame
    overall_median: float
    word_model: PipelineModel | None

    @classmethod
    def fit(cls, photos: DataFrame) -> SizeModel:
        size_counts = photos.groupBy("description", "photo_size").count()
        # These rows get a null description in the union, so their group yields the overall median.
        overall_counts = photos.groupBy("photo_size").count()
        medians = materialize(
            _compute_medians(materialize(union_by_name([size_counts, overall_counts])))
        )
        overall_row = medians.filter(isnull("description")).first()
        medians = medians.filter(isnotnull("description"))
        return cls(
            medians,
            overall_row["median_size"] if overall_row else 0.0,
            _fit_word_model(medians),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_size`` and, for comparison, the plain median as ``baseline_size``."""
        descriptions = (
            df.select("description")
            .distinct()
            .join(self.medians, "description", "left")
        )
        descriptions = descriptions.fillna(
            {"n_photos": 0, "median_size": self.overall_median}
        )
        if self.word_model is None:
            descriptions = descriptions.withColumn("prediction", log1p("median_size"))
        else:
            descriptions = self.word_model.transform(
                descriptions.withColumn("words", _tokenize_description())
            )
        log_size = col("prediction") + _shrinkage_weight() * (
            log1p("median_size") - col("prediction")
        )
        size = least(greatest(expm1(log_size), lit(0)), lit(MAX_WEIGHT))
        predictions = descriptions.select(
            "description",
            size.alias("predicted_size"),
            col("median_size").alias("baseline_size"),
        )
        return join_aggregate(df, predictions, "description")


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the model's and baseline's mean absolute log error on known sizes."""

    def mean_abs_log_error(prediction_col: str) -> Column:
        return avg(F.abs(log1p(prediction_col) - log1p("photo_size")))

    return predictions.filter("photo_size >= 0").agg(
        count("*").alias("n_judged"),
        mean_abs_log_error("predicted_size").alias("model_error"),
        mean_abs_log_error("baseline_size").alias("baseline_error"),
    )


def _tokenize_description() -> Column:
    return regexp_extract_all(lower("description"), lit(r"[\p{L}\p{M}]+"), 0)


def _shrinkage_weight() -> Column:
    return col("n_photos") / (col("n_photos") + DESCRIPTION_PRIOR)


def _compute_medians(histogram: DataFrame) -> DataFrame:
    """Compute exact medians from (description, size) counts without collecting a whole group."""
    histogram = histogram.withColumn("group", struct("description"))
    totals = histogram.groupBy("group").agg(F.sum("count").alias("n_photos"))
    ranked = preceding(
        histogram, ["description"], ["photo_size"], {"n_below": col("count")}
    )
    return (
        join_aggregate(ranked, totals, "group")
        .filter("n_photos BETWEEN 2 * n_below AND 2 * (n_below + count)")
        .groupBy("description", "n_photos")
        .agg(avg("photo_size").alias("median_size"))
    )


def _fit_word_model(medians: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on one row per description, or return None if there are no words."""
    training_df = medians.select(
        _tokenize_description().alias("words"),
        log1p("median_size").alias("label"),
        (_shrinkage_weight() * DESCRIPTION_PRIOR).alias("weight"),
    )
    n_words, total_weight = training_df.agg(
        F.sum(F.size("words")), F.sum("weight")
    ).first()
    if not n_words:
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS, binary=True
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=WORD_PRIOR / total_weight,
        standardization=False,
        solver="l-bfgs",
        maxIter=SOLVER_ITERATIONS,
    )
    return PipelineModel(
        [hashing_tf, regression.fit(hashing_tf.transform(training_df))]
    )
