"""Tables range-partitioned by key, so that accessing a few keys touches only a few partitions.

Updates are copy-on-write: affected partitions are rewritten with an anti-join and a union, and the
others are left untouched. Every partition is therefore plain Parquet holding only current rows.

Ranges are defined on the first key column if it is an integer, and on its hash otherwise. Each
partition is named after its inclusive upper bound. Rewritten ranges that exceed
`spark.gavelmart.keyRangeBytes` get new boundaries.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, collect_set, get, lit, xxhash64
from pyspark.sql.types import IntegralType, StructType

from gavelmart.functions.arrays import count_below, long_array
from gavelmart.operators.skew import compute_range_boundaries, lookup
from gavelmart.sources.files import get_input_size_bytes
from gavelmart.sources.scratch import materialize_measured
from gavelmart.sources.warehouse import KEY_RANGE_COLUMN, Change, Warehouse

RANGE_BYTES_SETTING = "spark.gavelmart.keyRangeBytes"
DEFAULT_RANGE_BYTES = 128 * 2**20

_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class KeyedTable:
    """A warehouse table identified by `name`, with files sorted by `key`.

    A table published in another layout is range-partitioned on its first update.
    """

    name: str
    key: Sequence[str]

    def near(
        self, warehouse: Warehouse, df: DataFrame, fallback_schema: StructType
    ) -> DataFrame:
        """Read all stored rows in the key ranges of `df`, without listing other partitions."""
        bounds = self._ends(warehouse)
        affected_ranges = self._touched(df, bounds) if len(bounds) > 1 else None
        return warehouse.read(self.name, fallback_schema, key_ranges=affected_ranges)

    def fetch(self, warehouse: Warehouse, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows that match `keys_df`, which should be the result of a filter.

        The keys' distinct ranges (at most one per partition) are broadcast so that Spark can apply
        dynamic partition pruning.
        """
        if len(self._ends(warehouse)) == 1:
            return lookup(warehouse.read(self.name), keys_df, self.key, "left_semi")
        ranges_df = broadcast(
            keys_df.select(self._range(keys_df, self._ends(warehouse))).distinct()
        )
        pruned_df = warehouse.read_partitioned(self.name).join(
            ranges_df, KEY_RANGE_COLUMN, "left_semi"
        )
        return lookup(pruned_df, keys_df, self.key, "left_semi").select(
            warehouse.schema(self.name).names
        )

    def replace(self, change: Change, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self._write(
            change, df, self._cut_anew(df, [_MAX_LONG], {_MAX_LONG}), replacing=None
        )

    def upsert(
        self, change: Change, updates_df: DataFrame, removing: DataFrame | None = None
    ) -> DataFrame:
        """Upsert `updates_df` by key and delete the stored rows whose key is in `removing`.

        A key containing a null matches no stored row. Returns `updates_df`, materialized so that it
        is computed only once.
        """
        warehouse = change.before
        bounds = self._ends(change.before)
        updates_df, affected_ranges = materialize_measured(
            updates_df, collect_set(self._range(updates_df, bounds))
        )
        delete_keys_df = updates_df.select(*self.key)
        affected_ranges = set(affected_ranges)
        if removing is not None:
            delete_keys_df = delete_keys_df.union(removing.select(*self.key))
            affected_ranges |= self._touched(removing, bounds)
        if self.name not in warehouse:
            self.replace(change, updates_df)
        elif affected_ranges:
            replacing = affected_ranges if len(bounds) > 1 else None
            existing_df = warehouse.read(self.name, key_ranges=replacing)
            unchanged_df = lookup(
                existing_df, delete_keys_df, self.key, "left_anti"
            ).select(existing_df.columns)
            bounds = self._cut_anew(
                existing_df.unionByName(updates_df), bounds, affected_ranges
            )
            self._write(change, unchanged_df.unionByName(updates_df), bounds, replacing)
        return updates_df

    def revise(
        self,
        change: Change,
        updates_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the key ranges affected by `updates_df` by applying `transform` to their rows.

        Unlike `upsert`, this writes each row only once. The table must exist, and every new row must
        match a row of `updates_df` on the first key column. The size of `updates_df` is used to
        estimate the size of the new rows.
        """
        warehouse = change.before
        bounds = self._ends(change.before)
        if affected_ranges := self._touched(updates_df, bounds):
            replacing = affected_ranges if len(bounds) > 1 else None
            existing_df = warehouse.read(self.name, key_ranges=replacing)
            keys_df = existing_df.select(self.key[0]).union(
                updates_df.select(self.key[0])
            )
            transformed_df = transform(existing_df).select(existing_df.columns)
            self._write(
                change,
                transformed_df,
                self._cut_anew(keys_df, bounds, affected_ranges),
                replacing,
            )

    def _ends(self, warehouse: Warehouse) -> list[int]:
        return sorted({*warehouse.key_ranges(self.name, self.key), _MAX_LONG})

    def _position(self, df: DataFrame) -> Column:
        first_key_col = self.key[0]
        if isinstance(df.schema[first_key_col].dataType, IntegralType):
            return coalesce(first_key_col, lit(_MAX_LONG))
        return xxhash64(first_key_col)

    def _range(self, df: DataFrame, bounds: list[int]) -> Column:
        bounds_array = long_array(bounds)
        range_index = (
            count_below(bounds_array, self._position(df)) if len(bounds) > 1 else lit(0)
        )
        return get(bounds_array, range_index).alias(KEY_RANGE_COLUMN)

    def _touched(self, df: DataFrame, bounds: list[int]) -> set[int]:
        return {
            bound
            for (bound,) in df.select(self._range(df, bounds)).distinct().collect()
        }

    def _cut_anew(
        self, df: DataFrame, bounds: list[int], affected_ranges: set[int]
    ) -> list[int]:
        """Return all upper bounds, re-splitting `affected_ranges` to half full if `df` overflows them."""
        max_range_bytes = int(
            df.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
        )
        if (size_bytes := get_input_size_bytes(df)) <= max_range_bytes * len(
            affected_ranges
        ):
            return bounds
        split_points = compute_range_boundaries(
            df,
            self._position(df),
            math.ceil(2 * size_bytes / max_range_bytes),
            df.count(),
        )
        interior_bounds = {
            bound
            for bound, next_bound in pairwise(bounds)
            if {bound, next_bound} <= affected_ranges
        }
        return sorted(
            {*bounds} - interior_bounds
            | {min(int(point), _MAX_LONG) for point in split_points}
        )

    def _write(
        self,
        change: Change,
        df: DataFrame,
        bounds: list[int],
        replacing: set[int] | None,
    ) -> None:
        partitioned_df = df.select("*", self._range(df, bounds)).hint(
            "rebalance", KEY_RANGE_COLUMN
        )
        change.replace_key_ranges(self.name, partitioned_df, self.key, replacing)
