"""Student segmentation by lesson count, tenure and recency."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    date_diff,
    lit,
    log,
    stddev_pop,
    struct,
)

from lessonledger.analytics.attendance import compute_attendance_spans
from lessonledger.functions.dates import date_or_today
from lessonledger.operators.periods import up_to
from lessonledger.sources.scratch import materialize

_MAX_ITERATIONS = 60

# K-means has converged once no centroid moves by more than this many standard deviations.
_CONVERGENCE_TOLERANCE = 0.01


def segment_students(
    lessons: DataFrame, as_of: date | None = None, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each student a k-means ``segment``, numbered from the fewest lessons to the most.

    The features are log(``lessons``), ``idle_days`` since the last lesson and ``span_days`` from
    the first lesson to the last, each standardised to mean 0 and variance 1.
    """
    activity = compute_attendance_spans(up_to(lessons, as_of)).select(
        "student_id",
        "lessons",
        date_diff(date_or_today(as_of), "last_date").alias("idle_days"),
        date_diff("last_date", "first_date").alias("span_days"),
    )
    activity = materialize(activity, "habits")
    features = [log("lessons"), F.col("idle_days"), F.col("span_days")]
    stats = activity.agg(
        *[struct(avg(col), stddev_pop(col)) for col in features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return activity.withColumn("segment", lit(0))

    scaled = [
        (col - mean) / (stddev or 1.0) for col, (mean, stddev) in zip(features, stats)
    ]
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
    )
    model = kmeans.fit(
        activity.select(array_to_vector(array(*scaled)).alias("features"))
    )
    centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
    return activity.withColumn("segment", _find_nearest_centroid(scaled, centroids))


def _find_nearest_centroid(
    features: list[Column], centroids: list[list[float]]
) -> Column:
    distances = [
        struct(
            sum((col - coord) ** 2 for col, coord in zip(features, centroid)).alias(
                "distance"
            ),
            lit(index).alias("number"),
        )
        for index, centroid in enumerate(centroids)
    ]
    return array_min(array(*distances))["number"]
