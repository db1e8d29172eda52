"""Helpers for inspecting a job's physical plans, including those of intermediate writes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tests.comparison import physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

ACTIONS = {
    DataFrameWriter: ("csv", "parquet", "saveAsTable"),
    ClassicFrame: ("checkpoint", "collect", "toArrow"),
}


class Plans(list[str]):
    """Physical plans as ``explain`` prints them."""

    def add(self, df: DataFrame) -> DataFrame:
        """Record the physical plan of ``df`` and return ``df`` unchanged."""
        self.append(physical_plan(df))
        return df


@contextmanager
def recorded_plans() -> Iterator[Plans]:
    """Record the plan of every DataFrame written, checkpointed or collected in this context."""
    plans = Plans()

    def wrap_action(action):
        def wrapper(target, *args, **kwargs):
            plans.add(target._df if isinstance(target, DataFrameWriter) else target)
            return action(target, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        for cls, names in ACTIONS.items():
            for name in names:
                stack.enter_context(
                    patch.object(cls, name, wrap_action(getattr(cls, name)))
                )
        yield plans


def find_operators(plans: Iterable[str], names: Iterable[str]) -> list[str]:
    """Return the given operator names that appear in any plan's operator tree."""
    trees = [plan.split("\n\n")[0] for plan in plans]
    return [name for name in names if any(name in tree for tree in trees)]
