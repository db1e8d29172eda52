"""In-memory copies of a data directory's tables for the brute-force reference checks."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.brute_force import Tfidf
from tests.comparison import run_sql


def to_sorted_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, sorted by ``keys`` to match the ``Corpus`` tables."""
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


@dataclass(frozen=True)
class Corpus:
    """The valid rows of each table, sorted by its key."""

    folder: str

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(self.folder, query).to_pandas()

    @cached_property
    def labeled(self) -> pd.DataFrame:
        return self.sql(
            "FROM labeled_reviews WHERE review IS NOT NULL ORDER BY recommendationid"
        )

    @cached_property
    def labels(self) -> np.ndarray:
        return self.labeled.label.to_numpy()

    @cached_property
    def feed(self) -> pd.DataFrame:
        return self.sql("FROM review_feed WHERE review IS NOT NULL ORDER BY feed_id")

    @cached_property
    def stop_words(self) -> set[str]:
        return set(self.sql("FROM stop_words").word)

    @cached_property
    def tfidf(self) -> Tfidf:
        return Tfidf(self.labeled.review, self.stop_words)

    @cached_property
    def matrix(self) -> np.ndarray:
        return self.tfidf.matrix(self.labeled.review)

    @cached_property
    def embeddings(self) -> pd.DataFrame:
        return self.sql("""
            FROM embeddings
            WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
            ORDER BY vec_id
        """)

    @cached_property
    def points(self) -> np.ndarray:
        return np.stack(self.embeddings.embedding).astype(np.float64)
