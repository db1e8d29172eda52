"""The shared directory where jobs write their outputs and read those of upstream jobs."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from reviewsurge.sources import files
from reviewsurge.sources.parquet import save_table, write_parquet
from reviewsurge.sources.scratch import create_scratch_dir


@dataclass(frozen=True)
class Workspace:
    """Named outputs under one root directory. Each job overwrites only its own subdirectories.

    ``table_prefix`` prevents catalog table and view names from colliding across workspaces.
    """

    spark: SparkSession
    root: str
    table_prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> Workspace:
        """Create an empty workspace in shared scratch storage for the application's lifetime."""
        return cls(
            spark, create_scratch_dir(spark, name), f"scratch_{uuid4().hex[:12]}_"
        )

    def path(self, name: str) -> str:
        """Return the directory path of an output."""
        return f"{self.root.rstrip('/')}/{name}"

    def table_name(self, name: str) -> str:
        """Return the catalog name of an output."""
        return f"{self.table_prefix}{name}"

    def require(self, name: str) -> str:
        """Return the path of an upstream output, raising if it is missing or incomplete."""
        path = self.path(name)
        if not files.is_complete(self.spark, path):
            raise files.MissingInputError(
                f"{name} is missing or incomplete at {path}; run the job that writes it first"
            )
        return path

    def load(self, name: str) -> DataFrame:
        """Read a stored Parquet output."""
        return self.spark.read.parquet(self.require(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output as Parquet and return a DataFrame over the written files."""
        return write_parquet(df, self.path(name))

    def store_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write an output as a Parquet-backed catalog table and return that table."""
        return save_table(df, self.table_name(name), self.path(name))

    def store_reports(
        self, folder: str, reports: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Write independent reports concurrently, since one alone rarely saturates the cluster."""
        with ThreadPoolExecutor(len(reports)) as pool:
            futures = {
                name: pool.submit(
                    inheritable_thread_target(self.spark)(self.store),
                    f"{folder}/{name}",
                    df,
                )
                for name, df in reports.items()
            }
            return {name: future.result() for name, future in futures.items()}
