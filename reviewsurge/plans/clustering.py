"""Unsupervised job that checks whether review-bombing reviews form a distinct cluster."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewsurge.models import latent
from reviewsurge.models.silhouette import ClusteringCandidate, compare_cluster_counts
from reviewsurge.models.term_reports import top_terms_by_mean_weight
from reviewsurge.models.vocabulary import VOCABULARY_SIZE, Vocabulary, featurized
from reviewsurge.operators.evaluation import group_composition
from reviewsurge.schema import REVIEW_ID
from reviewsurge.sources.scratch import cached
from reviewsurge.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReviewClusters:
    """Result of ``learn_clusters``. All reports are derived from the cached ``points``."""

    vocabulary: Vocabulary
    space: latent.LatentSpace
    candidates: list[ClusteringCandidate]
    points: DataFrame

    def assignments(self) -> DataFrame:
        """Return the id, ``label`` and ``cluster`` of each review."""
        return self.points.select(REVIEW_ID, "label", "cluster")

    def silhouettes(self) -> DataFrame:
        """Return the ``silhouette`` score and ``chosen`` flag for each candidate ``k``."""
        results = self.candidates
        columns = {
            "k": pa.array(
                [candidate.clustering.k for candidate in results], pa.int32()
            ),
            "silhouette": pa.array(
                [candidate.silhouette for candidate in results], pa.float64()
            ),
            "chosen": pa.array([candidate.chosen for candidate in results], pa.bool_()),
        }
        return self.points.sparkSession.createDataFrame(pa.table(columns))

    def profiles(self) -> DataFrame:
        """Return each cluster's size, top terms, and share of label 1 versus the overall share."""
        composition = group_composition(self.assignments(), "cluster")
        terms = top_terms_by_mean_weight(self.points, self.vocabulary, "cluster")
        return composition.join(terms.select("cluster", "top_terms"), "cluster")

    def plane(self) -> DataFrame:
        """Return sampled reviews projected to 2D, with ``label``, ``cluster``, ``x`` and ``y``."""
        projected = latent.project_sample_to_plane(
            self.points.drop("features"), REVIEW_ID
        )
        return projected.select(REVIEW_ID, "label", "cluster", "x", "y")


@contextmanager
def learn_clusters(
    labeled: DataFrame,
    stop_words: Collection[str],
    n_terms: int = VOCABULARY_SIZE,
    n_components: int = latent.CLUSTER_COMPONENTS,
) -> Iterator[ReviewClusters]:
    """Project review texts into a latent space and cluster them. Labels are not used for fitting.

    Write any results inside the ``with`` block, because cached data is unpersisted on exit.
    """
    with featurized(labeled, stop_words, n_terms) as (vocabulary, examples):
        space = latent.fit_latent_space(examples, len(vocabulary), n_components)
        log.info(
            "Latent components keep %.1f%% of the variance",
            100 * space.explained_variance,
        )
        projected = examples.withColumn("vector", space.project("features"))
        with cached(projected, replacing=examples):
            candidates = compare_cluster_counts(projected, REVIEW_ID)
            chosen = [
                candidate.clustering for candidate in candidates if candidate.chosen
            ]
            cluster = (
                chosen[0].assign()["cluster"] if chosen else F.lit(None).cast("int")
            )
            with cached(
                projected.withColumn("cluster", cluster), replacing=projected
            ) as points:
                yield ReviewClusters(vocabulary, space, candidates, points)


def cluster_reviews(
    labeled: DataFrame,
    stop_words: Collection[str],
    workspace: Workspace,
    n_terms: int = VOCABULARY_SIZE,
    n_components: int = latent.CLUSTER_COMPONENTS,
) -> dict[str, DataFrame]:
    """Cluster the reviews and write ``assignments``, ``silhouettes``, ``profiles`` and ``map``."""
    with learn_clusters(labeled, stop_words, n_terms, n_components) as clusters:
        return workspace.store_reports(
            "clustering",
            {
                "assignments": clusters.assignments(),
                "silhouettes": clusters.silhouettes(),
                "profiles": clusters.profiles(),
                "map": clusters.plane(),
            },
        )
