"""Order-dependent aggregates defined by the caller."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame


def ordered_fold(members: DataFrame, group: list[str], fields: list[str],
                 folds: dict[str, tuple[Any, Callable[[Any, tuple], Any], str]]) -> DataFrame:
    """One row per group with the result of each fold over its records in arrival order.

    `members` holds a row per (window, record) from any of the window functions.
    A fold is a start value, a step (value so far, record) -> new value, and the
    SQL type of its value; a record is the tuple of `fields`. Start values must be
    immutable. Records stream through sorted partitions, so a window of any size
    needs memory for one batch of records and its value only.
    """
    width, names = len(group), [*group, *folds]
    starts = tuple(start for start, _, _ in folds.values())
    steps = tuple(step for _, step, _ in folds.values())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, values = None, starts
        for batch in batches:
            done = []
            columns = [batch[c].astype(object).where(batch[c].notna(), None) for c in batch.columns]
            for row in zip(*columns, strict=True):
                if row[:width] != current:
                    if current is not None:
                        done.append(current + values)
                    current, values = row[:width], starts
                values = tuple(step(value, row[width:]) for step, value in zip(steps, values, strict=True))
            yield pd.DataFrame(done, columns=names)
        if current is not None:
            yield pd.DataFrame([current + values], columns=names)

    rows = (members.select(*group, "ord", *fields).repartition(*group).sortWithinPartitions(*group, "ord").drop("ord"))
    types = [f"`{c}` {members.schema[c].dataType.simpleString()}" for c in group]
    return rows.mapInPandas(run, ", ".join(types + [f"`{name}` {kind}" for name, (_, _, kind) in folds.items()]))
