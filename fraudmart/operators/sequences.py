"""Skew-tolerant window operations per key, such as finding a card's previous operation.

A plain window sends all rows of a key to one task. :func:`apply_per_key` keeps that single-shuffle
plan for regular keys, and splits the rows of hot keys into slices distributed across many tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fraudmart.functions.times import TIMESTAMP_RESOLUTION, time_slot
from fraudmart.operators.joins import skew_aware_join
from fraudmart.operators.skew import (
    HotKeys,
    get_hot_key_split_count,
    detect_hot_keys,
    spread,
    get_task_count,
)
from fraudmart.storage.scratch import materialize

PREVIOUS = {"previous": -1}
NEXT = {"next": 1}


class Windows:
    """Window functions for keys whose rows fit in one task. ``order_by`` must have no ties within a key."""

    def distinct(self, df: DataFrame) -> DataFrame:
        """Remove duplicate rows, using the same task sizing as the window operations."""
        return self._grouped(df, df.columns).distinct()

    def neighbours(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        columns: Sequence[str],
        offsets: Mapping[str, int],
    ) -> DataFrame:
        """Add a lag/lead struct of ``columns`` for each named offset, or null if there is no row at that offset."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        values = struct(*columns)
        offset_columns = {
            name: lead(values, offset).over(window) for name, offset in offsets.items()
        }
        return self._grouped(df, keys).withColumns(offset_columns)

    def running_total(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        value: Column,
        output_col: str,
    ) -> DataFrame:
        """Add the cumulative sum of the non-null ``value`` per key, including the current row."""
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._grouped(df, keys).withColumn(output_col, F.sum(value).over(window))

    def trailing_totals(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time_col: str,
        lookback: timedelta,
        columns: Sequence[str],
    ) -> DataFrame:
        """Replace the non-null ``columns`` with their rolling sums over ``lookback``, with both bounds inclusive.

        Spark recomputes a sliding frame for every row, so this subtracts two cumulative sums instead.
        """
        window = Window.partitionBy(*keys).orderBy("_tick")
        cumulative = window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
        expired = window.rangeBetween(
            Window.unboundedPreceding, -lookback // TIMESTAMP_RESOLUTION - 1
        )
        totals = {
            name: F.sum(name).over(cumulative) - zeroifnull(F.sum(name).over(expired))
            for name in columns
        }
        ticks_df = self._grouped(df, keys).withColumn(
            "_tick", time_slot(col(time_col), TIMESTAMP_RESOLUTION)
        )
        return ticks_df.withColumns(totals).drop("_tick")

    def median(
        self,
        df: DataFrame,
        key: str,
        value_col: str,
        output_col: str,
        min_rows: int = 1,
    ) -> DataFrame:
        """Add each key's exact lower median of the non-null ``value_col``. Drop keys with under ``min_rows`` rows."""
        window = Window.partitionBy(key).orderBy(value_col)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked_df = df.withColumns(
            {
                "_reached": row_number().over(window),
                "_size": count("*").over(full_window),
            }
        )
        upper_half = when(expr("2L * _reached >= _size"), col(value_col))
        eligible_df = ranked_df.filter(col("_size") >= min_rows)
        return eligible_df.withColumn(
            output_col, F.min(upper_half).over(full_window)
        ).drop("_reached", "_size")

    def _grouped(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Hook to repartition by ``keys``. A no-op here, as :func:`apply_per_key` already partitions regular keys."""
        return df


class SlicedWindows(Windows):
    """Equivalent window functions for hot keys: compute within slices, then combine only their boundary rows."""

    def __init__(self, row_count: int = 0):
        self._row_count = row_count

    def neighbours(self, df, keys, order_by, columns, offsets):
        max_offset = max(map(abs, offsets.values()))
        local_offsets = {f"_local_{name}": offset for name, offset in offsets.items()}
        boundary_offsets = {"_behind": -max_offset, "_ahead": max_offset}
        local_df = super().neighbours(
            self._slices(df, keys, order_by),
            [*keys, "_slice"],
            order_by,
            columns,
            local_offsets | boundary_offsets,
        )
        is_interior = col("_behind").isNotNull() & col("_ahead").isNotNull()
        regrouped_df = local_df.withColumn(
            "_slice", when(is_interior, col("_slice"))
        ).drop(*boundary_offsets)
        cross_slice_df = super().neighbours(
            regrouped_df, [*keys, "_slice"], order_by, columns, offsets
        )
        return cross_slice_df.withColumns(
            {name: coalesce(f"_local_{name}", name) for name in offsets}
        ).drop("_slice", *local_offsets)

    def running_total(self, df, keys, order_by, value, output_col):
        slice_window = Window.partitionBy(*keys, "_slice")
        local_df = super().running_total(
            self._slices(df, keys, order_by),
            [*keys, "_slice"],
            order_by,
            value,
            output_col,
        )
        # The last row of each slice holds the slice total. These rows are grouped under a null _group.
        regrouped_df = local_df.withColumn(
            "_group", lead("_slice").over(slice_window.orderBy(*order_by))
        )
        cross_slice_df = super().running_total(
            regrouped_df, [*keys, "_group"], order_by, col(output_col), "_through"
        )
        slice_offset = F.max(
            when(col("_group").isNull(), col("_through") - col(output_col))
        ).over(slice_window)
        sliced_df = self._grouped(cross_slice_df, [*keys, "_slice"])
        return sliced_df.withColumn(output_col, col(output_col) + slice_offset).drop(
            "_slice", "_group", "_through"
        )

    def trailing_totals(self, df, keys, time_col, lookback, columns):
        event_slot = time_slot(col(time_col), lookback)
        replicated_df = df.withColumn(
            "_slot", explode(array(event_slot, event_slot + 1))
        )
        totals_df = super().trailing_totals(
            replicated_df, [*keys, "_slot"], time_col, lookback, columns
        )
        return totals_df.filter(col("_slot") == event_slot).drop("_slot")

    def median(self, df, key, value_col, output_col, min_rows=1):
        """Add each key's median. Counts and medians are materialized so Spark knows they are small enough to broadcast."""
        materialized_df = materialize(df)
        histogram_df = materialized_df.groupBy(key, value_col).count()
        counts_df = materialize(
            materialized_df.groupBy(key)
            .agg(count("*").alias("_size"))
            .filter(col("_size") >= min_rows)
        )
        cumulative_df = self.running_total(
            histogram_df, [key], [value_col], col("count"), "_reached"
        )
        upper_half_df = skew_aware_join(cumulative_df, counts_df, key).filter(
            "2 * _reached >= _size"
        )
        return skew_aware_join(
            materialized_df,
            materialize(
                upper_half_df.groupBy(key).agg(F.min(value_col).alias(output_col))
            ),
            key,
        )

    def _grouped(self, df, keys):
        return (
            spread(df, self._row_count, *keys)
            if get_task_count(df.sparkSession, self._row_count) > 1
            else df
        )

    def _slices(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Range-partition into numbered slices of similar size, even if the first sort column is constant.

        Range boundaries are fixed once per shuffle, so they are stable across task retries. They can change on
        re-evaluation: use slice IDs within a single branch of a plan only, and never as a join key.
        """
        num_slices = get_hot_key_split_count(df.sparkSession, self._row_count)
        return df.repartitionByRange(num_slices, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, Windows], DataFrame],
    hot_keys: HotKeys | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``transform`` to regular and hot keys separately, each with the appropriate window implementation.

    ``transform`` must process each key independently. Regular keys arrive partitioned by ``key``, so its
    distincts, windows and aggregates need no further shuffle. Pass ``hot_keys`` if :func:`detect_hot_keys` has
    already run on a cheaper table with the same keys. Rows with a null key are dropped.

    Pass expensive row-level steps, such as lookups, as ``prepare``. It runs after the regular/hot split,
    so each branch processes only its own rows rather than the full input.
    """
    hot_keys = detect_hot_keys(df, key) if hot_keys is None else hot_keys
    keyed_df = df.filter(col(key).isNotNull())
    if not hot_keys:
        return transform(spread(prepare(keyed_df), hot_keys.all_rows, key), Windows())
    regular_df, hot_df = (
        skew_aware_join(keyed_df, hot_keys.table, key, how).select(keyed_df.columns)
        for how in ("left_anti", "left_semi")
    )
    regular_result_df = transform(
        spread(prepare(regular_df), hot_keys.all_rows, key), Windows()
    )
    return regular_result_df.unionByName(
        transform(prepare(hot_df), SlicedWindows(hot_keys.hot_rows))
    )
