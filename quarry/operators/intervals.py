"""Time-interval joins expressed as equi-joins on day buckets.

Both operators avoid a per-group sort or a nested-loop join: each interval is
exploded into the calendar days it touches (a number that grows with the time
span, not with data volume), and rows meet their candidate intervals through an
equi-join on (group, day) followed by the exact range condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.session import small


def elapsed_seconds(start, end) -> Column:
    """Seconds between two wall-clock times, with microseconds, in any session time zone."""
    gap = end - start
    part = lambda unit: F.extract(F.lit(unit), gap)
    return ((part("DAY") * 24 + part("HOUR")) * 60 + part("MINUTE")) * 60 + part("SECOND")


def assign_to_next_event(rows: DataFrame, events: DataFrame, *, by: str, time: str,
                         event_time: str, event_id: str) -> DataFrame:
    """Attach to each row the first event of its group strictly later than ``time``.

    ``events`` (config-sized, e.g. successful runs) gets its predecessor per group;
    event e owns the half-open interval [previous event time, e.time), the first
    event owns everything before it.  Rows with no later event get nulls.  Added
    columns: ``event_id``, ``event_time`` and ``prev_event_time`` (the names given).
    """
    ev = events.select(F.col(by).alias("_by"), F.col(event_id).alias("_eid"),
                       F.col(event_time).alias("_et"))
    order = Window.partitionBy("_by").orderBy("_et", "_eid")
    ev = ev.withColumn("_lo", F.lag("_et").over(order))
    ev = small(ev.withColumn("_eday", F.explode(F.sequence(
        F.to_date(F.coalesce("_lo", "_et")), F.to_date("_et")))))
    first_day = small(events.groupBy(F.col(by).alias("_fby")).agg(
        F.min(F.to_date(event_time)).alias("_first_day")))
    keyed = rows.join(first_day, F.col(by) == F.col("_fby"), "left").withColumn(
        "_day", F.greatest(F.to_date(time), F.col("_first_day")))
    cond = (
        (F.col(by) == F.col("_by")) & (F.col("_day") == F.col("_eday"))
        & (F.col("_lo").isNull() | (F.col(time) >= F.col("_lo"))) & (F.col(time) < F.col("_et"))
    )
    joined = keyed.join(ev, cond, "left")
    return joined.select(
        *rows.columns, F.col("_eid").alias(event_id), F.col("_et").alias(event_time),
        F.col("_lo").alias(f"prev_{event_time}"),
    )


def overlapping_pairs(spans: DataFrame, *, by: str, key: str, start: str, end: str,
                      carry: list[str]) -> DataFrame:
    """Pairs of spans of the same group that overlap by more than zero time.

    A span with a null end is open-ended.  Each span is exploded into the days
    from its start to its end (open spans up to the group's last start), and a
    pair is emitted only from the day holding the later of the two starts, so it
    appears once.  Output: ``by``, ``{key}_a`` < ``{key}_b``, carried columns with
    suffixes, and ``overlap_s`` (null when both are open).
    """
    last_start = spans.groupBy(by).agg(F.max(start).alias("_last"))
    upper = F.greatest(F.col(start), F.least(F.col(end), F.col("_last")))
    s = spans.join(small(last_start), by).withColumn(
        "_day", F.explode(F.sequence(F.to_date(start), F.to_date(upper))))
    a = s.select(by, "_day", *[F.col(c).alias(f"{c}_a") for c in [key, start, end, *carry]])
    b = s.select(by, "_day", *[F.col(c).alias(f"{c}_b") for c in [key, start, end, *carry]])
    later = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))
    first_end = F.least(F.col(f"{end}_a"), F.col(f"{end}_b"))
    pairs = a.join(b, [by, "_day"]).where(
        (F.col(f"{key}_a") < F.col(f"{key}_b"))
        & (F.col("_day") == F.to_date(later))
        & (first_end.isNull() | (first_end > later))
    )
    overlap = F.when(first_end.isNotNull(), F.floor(elapsed_seconds(later, first_end)).cast("long"))
    return pairs.select(
        by, f"{key}_a", f"{key}_b", *[f"{c}_a" for c in carry], *[f"{c}_b" for c in carry],
        overlap.alias("overlap_s"))
