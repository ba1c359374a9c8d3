"""Theme clustering of documents using their L2-normalized embeddings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tramline.functions import vectors
from tramline.sources.scratch import materialize


def cluster_themes(
    documents: DataFrame, num_themes: int = 12, seed: int = 1
) -> DataFrame:
    """Return each document's k-means cluster (`theme`) and squared `distance` to its centroid.

    Centroids are recomputed from the final assignments because the fitted centroids lag them by
    one iteration.
    """
    points = documents.selectExpr(
        "row_id", f"{vectors.l2_normalize('embedding')} AS direction"
    )
    points = materialize(points).withColumn("features", array_to_vector("direction"))
    if points.isEmpty():
        return points.selectExpr("row_id", "0 AS theme", "0D AS distance")
    kmeans = KMeans(
        k=num_themes, seed=seed, maxIter=40, tol=0.005, predictionCol="theme"
    )
    assignments = kmeans.fit(points).transform(points)
    centroids = assignments.groupBy("theme").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    # Safe to broadcast: there are at most `num_themes` centroids.
    return assignments.join(broadcast(centroids), "theme").selectExpr(
        "row_id",
        "theme",
        f"{vectors.squared_distance('direction', 'centre')} AS distance",
    )
