"""Bounded-memory frequent-item summaries (mergeable Misra-Gries).

Each task keeps at most ``capacity`` counters per group: batch counts are added
to the summary and, when it overflows, the (capacity+1)-th largest count is
subtracted from all counters and non-positive ones dropped.  Summaries from all
tasks are then summed by Spark.  Every estimate is a lower bound that undercounts
by at most N / (capacity + 1), N being the group's item count.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


def _prune(counter: dict, capacity: int) -> dict:
    if len(counter) <= capacity:
        return counter
    cut = sorted(counter.values(), reverse=True)[capacity]
    return {k: v - cut for k, v in counter.items() if v > cut}


def _summarise(capacity: int):
    def run(batches):
        summaries: dict = {}
        for batch in batches:
            frame = batch.to_pandas()
            if frame.empty:
                continue
            counts = frame.groupby(["group", "item"], sort=False).size()
            for (group, item), n in counts.items():
                s = summaries.setdefault(group, {})
                s[item] = s.get(item, 0) + int(n)
            for group in list(summaries):
                summaries[group] = _prune(summaries[group], capacity)
        groups, items, counts = [], [], []
        for group, s in summaries.items():
            for item, n in s.items():
                groups.append(group)
                items.append(item)
                counts.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups, pa.string()), pa.array(items, pa.string()), pa.array(counts, pa.int64())],
            names=["group", "item", "estimate"])
    return run


def frequent_items(df: DataFrame, group: str, item: str, capacity: int = 1000) -> DataFrame:
    """(group, item, estimate) lower-bound counts from per-task summaries, merged by Spark."""
    pairs = df.select(F.col(group).cast("string").alias("group"), F.col(item).cast("string").alias("item"))
    partial = pairs.mapInArrow(_summarise(capacity), "group string, item string, estimate bigint")
    merged = partial.groupBy("group", "item").agg(F.sum("estimate").alias("estimate"))
    return merged.withColumnRenamed("group", group).withColumnRenamed("item", item)
