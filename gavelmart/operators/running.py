"""Running figures over ordered rows, without giving a large group to a single task.

A window puts each of its partitions into one task. Here a hot group, or a whole table without a
key, is first cut into consecutive segments. Each segment runs its own window, and then adds what
it inherits from the segments before it, which takes just one summary row for each of them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from gavelmart.operators import skew


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose results for consecutive stretches of rows can be put together."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_segment: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]

    def so_far(self, inherited: Column, frame: WindowSpec) -> Column:
        """The figure over the rows of a window frame and those that `inherited` stands for."""
        return self.combine(inherited, self.over_frame(self.value).over(frame))

    def handed_on(self, order: Column, frame: WindowSpec) -> Column:
        """In an aggregate by segment: the figure over the segments of a window frame."""
        return self.over_frame(self.over_segment(self.value, order)).over(frame)


def greatest(value: Column) -> RunningAggregate:
    """The greatest non-null value; null if there is none."""
    return RunningAggregate(value, F.max, lambda each, _order: F.max(each), F.greatest)


def least(value: Column) -> RunningAggregate:
    """The least non-null value; null if there is none."""
    return RunningAggregate(value, F.min, lambda each, _order: F.min(each), F.least)


def total(value: Column) -> RunningAggregate:
    """The sum of the values; 0 if there are none."""
    return RunningAggregate(
        value,
        F.sum,
        lambda each, _order: F.sum(each),
        lambda before, within: zeroifnull(before) + zeroifnull(within),
    )


def latest(value: Column) -> RunningAggregate:
    """The last non-null value; null if there is none."""
    return RunningAggregate(
        value,
        lambda each: last(each, ignorenulls=True),
        lambda each, order: max_by(each, when(each.isNotNull(), order)),
        lambda before, within: coalesce(within, before),
    )


def with_earlier(
    rows: DataFrame,
    key: str | None,
    order: Sequence[str],
    figures: dict[str, RunningAggregate],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add to each row the `figures` of the rows before it that have its `key`.

    `order` must tell a key's rows apart, and neither of them may be null. Without a key, the whole
    table is one sequence. Segments are planned from a scan of `rows`, or of `sized_by`, a cheaper
    table with at least the same values of the key and the first order column.
    """
    sized_by = rows if sized_by is None else sized_by
    hot = None if key is None else skew.find_hot_keys(sized_by, key)
    if key is not None and hot is None:
        frame = preceding_rows_window([key], order)
        return rows.withColumns(
            {name: figure.so_far(lit(None), frame) for name, figure in figures.items()}
        )

    keys = [] if key is None else [key]
    segment = [*keys, "_segment"]
    row_count = sized_by.count()
    segmented = skew.with_segments(rows, order, sized_by, hot, row_count)
    place = struct(*order) if len(order) > 1 else col(order[0])
    # Without a key this window has a single partition, of at most `skew.MAX_SEGMENTS` rows.
    before = preceding_rows_window(keys, ["_segment"])
    inherited = segmented.groupBy(*segment).agg(
        *(
            figure.handed_on(place, before).alias(f"_{name}")
            for name, figure in figures.items()
        )
    )
    if hot is not None:
        inherited = inherited.where(hot.mask)
    frame = preceding_rows_window(segment, order)
    by_segment = skew.repartition_by_size(segmented, segment, row_count)
    return by_segment.join(inherited, segment, "left").select(
        *rows.columns,
        *(
            figure.so_far(col(f"_{name}"), frame).alias(name)
            for name, figure in figures.items()
        ),
    )


def preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    """The window of all rows before the current one that share its keys."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
