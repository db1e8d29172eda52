"""Clustering queries for review text and precomputed dense embeddings.

Fitting is unsupervised. Labels are only compared with the clusters afterwards, to check whether
bombing reviews form their own clusters. Incomplete and non-finite vectors are filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsurge.functions.columns import inline_rows
from reviewsurge.models import kmeans, latent, silhouette
from reviewsurge.plans import clustering
from reviewsurge.queries.inputs import labeled_texts, stop_words
from reviewsurge.sources.scratch import cached, stage
from reviewsurge.sources.tables import read_table
from reviewsurge.sources.workspace import Workspace

EMBEDDING_DIMENSIONS = 64
EMBEDDING_CLUSTERS = 6


def _embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    points = read_table(spark, sf_dir, "embeddings", spread=True)
    valid_points = points.filter(
        kmeans.is_complete_vector("embedding", EMBEDDING_DIMENSIONS)
    )
    return valid_points.withColumnRenamed("embedding", "vector")


def cluster_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the labeled reviews by text, write the reports and return the cluster assignments."""
    reviews = labeled_texts(spark, sf_dir)
    workspace = Workspace.scratch(spark, "clusters")
    return clustering.cluster_reviews(reviews, stop_words(spark, sf_dir), workspace)[
        "assignments"
    ]


def cluster_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cluster's size, share of bombing reviews and top 12 terms."""
    reviews = labeled_texts(spark, sf_dir)
    with clustering.learn_clusters(reviews, stop_words(spark, sf_dir)) as clusters:
        return stage(clusters.profiles(), "cluster-profiles")


def review_cluster_silhouettes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return silhouette scores for 2 to 6 review clusters, flagging the selected k."""
    reviews = labeled_texts(spark, sf_dir)
    with clustering.learn_clusters(reviews, stop_words(spark, sf_dir)) as clusters:
        return clusters.silhouettes()


def review_map_2d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project up to 30,000 sampled reviews to 2D, with their assigned cluster and true label."""
    reviews = labeled_texts(spark, sf_dir)
    with clustering.learn_clusters(reviews, stop_words(spark, sf_dir)) as clusters:
        return stage(clusters.plane(), "review-map")


def kmeans_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster and squared distance (k=6, best of 10 runs)."""
    with cached(_embeddings(spark, sf_dir)) as points:
        models = kmeans.fit_kmeans(points, "vec_id", [EMBEDDING_CLUSTERS])
    if not models:
        return spark.createDataFrame(
            [], "vec_id bigint, cluster int, squared_distance double"
        )
    return points.withColumn("nearest", models[-1].assign()).select(
        "vec_id", "nearest.*"
    )


def select_cluster_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embeddings for k from 2 to 6, flagging the k with the best silhouette score."""
    with cached(_embeddings(spark, sf_dir)) as points:
        candidates = silhouette.compare_cluster_counts(points, "vec_id")
    rows = [
        {
            "k": candidate.clustering.k,
            "vec_id": F.col("vec_id"),
            "cluster": candidate.clustering.assign()["cluster"],
            "silhouette": F.lit(candidate.silhouette).cast("double"),
            "chosen": candidate.chosen,
        }
        for candidate in candidates
        if candidate.clustering.k in silhouette.CLUSTER_COUNTS
    ]
    if not rows:
        schema = "k int, vec_id bigint, cluster int, silhouette double, chosen boolean"
        return spark.createDataFrame([], schema)
    return points.select(inline_rows(rows))


def sampled_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score of the embeddings' labels on a sample of up to 25,000 rows."""
    with cached(_embeddings(spark, sf_dir)) as points:
        return silhouette.sampled_silhouette(points, "vec_id", "label")


def project_2d(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project up to 30,000 sampled embeddings to 2D for plotting."""
    with cached(_embeddings(spark, sf_dir)) as points:
        return latent.project_sample_to_plane(points, "vec_id").drop("vector")
