"""Market segments by k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haggle.functions.attributes import count_listed_defects
from haggle.reports.selection import filter_known_hardware
from haggle.schemas import LISTING_KEY
from haggle.session import checkpoint_dataframe

# For training, log prices are taken to this step, which bounds the number of different points.
_LOG_PRICE_STEP = 0.02
# A fixed layout of the training points makes the seeded start independent of the cluster and the input's order.
_TRAINING_PARTITIONS = 4


def offer_segments(offers: DataFrame, segments: int = 8, seed: int = 42) -> DataFrame:
    """Divide the offers into segments alike in log price, log storage, battery health and number of defects.

    Each coordinate is standardised. The iterations run over the different points, weighted by their offers.
    """
    points = filter_known_hardware(offers).select(
        *LISTING_KEY,
        "price",
        "storage_gb",
        "battery",
        count_listed_defects("feature_list").alias("defects")
    )
    others = [
        F.log("storage_gb"),
        F.col("battery").cast("double"),
        F.col("defects").cast("double"),
    ]
    stepped_price = F.round(F.log("price") / _LOG_PRICE_STEP) * _LOG_PRICE_STEP
    counted = points.groupBy(F.array(stepped_price, *others).alias("point")).count()
    cells = checkpoint_dataframe(
        counted.repartition(_TRAINING_PARTITIONS, "point").sortWithinPartitions("point")
    )
    if cells.count() < 2:
        return points.withColumn("segment", F.lit(0))

    summary = Summarizer.metrics("mean", "std").summary(
        array_to_vector("point"), F.col("count").cast("double")
    )
    means, deviations = cells.select(summary).first()[0]
    scaled = [
        (F.get("point", axis) - float(mean))
        * (1 / float(deviation) if deviation > 1e-9 else 0.0)
        for axis, (mean, deviation) in enumerate(zip(means, deviations))
    ]
    features = array_to_vector(F.array(*scaled))

    learner = KMeans(
        k=segments,
        seed=seed,
        weightCol="count",
        maxIter=100,
        tol=0.02,
        predictionCol="segment",
    )
    model = learner.fit(cells.withColumn("features", features))
    located = points.withColumn("point", F.array(F.log("price"), *others)).withColumn(
        "features", features
    )
    return model.transform(located).drop("point", "features")
