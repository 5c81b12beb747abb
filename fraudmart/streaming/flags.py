"""Incremental flag updates for rules that compare a card's neighbouring rows, with no limit on late data.

Most rows in a delivery fall on one or two days, with a few more on each of dozens of older days. Past rows are
therefore partitioned by day and sorted within each file by card bucket (``card_group``). For an older day, a batch
reads only the Parquet pages of the affected buckets, re-evaluates only the hours around its rows, and writes only
the flags that changed.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sort_array,
    to_date,
)

from fraudmart.functions.times import is_in_days, time_slot
from fraudmart.operators.joins import skew_aware_join
from fraudmart.storage.scratch import materialize
from fraudmart.streaming.batches import DailyTable
from fraudmart.warehouse import Warehouse

NUM_CARD_BUCKETS = 64


class IncrementalFlags:
    """Incrementally maintain the flags produced by ``rule``.

    The rule's result for a row must depend only on the same card's rows within the time interval ``reach`` of it.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        state_table: str,
        flags_table: str,
        reach: timedelta,
        rule: Callable[[DataFrame], DataFrame],
    ):
        self._seen, self._flags = (
            DailyTable(warehouse, name, "trans_date")
            for name in (state_table, flags_table)
        )
        self._reach, self._rule = reach, rule

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Store a batch and recompute each card's flags within one time slot of its new rows.

        One extra slot on each side is read as context for the rule.
        """
        self._seen.append(
            batch_df.withColumn(
                "card_group", pmod(F.hash("card_key"), lit(NUM_CARD_BUCKETS))
            ),
            batch_id,
        )
        new_rows = self._seen.read_batch(batch_id)
        if batch_id == 0:
            self._flags.append(self._rule(new_rows.drop("card_group")), batch_id)
        elif buckets_by_day := self._groups_by_day(new_rows):
            scans = (
                self._seen.read([day]).filter(_in_buckets(buckets_by_day[day]))
                for day in sorted(buckets_by_day)
            )
            context_rows = materialize(
                self._near(
                    reduce(DataFrame.union, scans).drop("card_group"), new_rows, slots=2
                )
            )
            stored_flags, recomputed_flags = (
                self._near(flags, new_rows, 1)
                for flags in (
                    self._flags.read(buckets_by_day),
                    self._rule(context_rows),
                )
            )
            self._flags.replace_rows(stored_flags, recomputed_flags, batch_id)

    def _groups_by_day(self, new_rows: DataFrame) -> dict[date, list[int]]:
        """Map each stored day to the sorted card buckets needed as context. Collects at most one row per day."""
        first_day, last_day = (
            to_date(col("trans_date") + offset * self._reach) for offset in (-3, 3)
        )
        bucket_days = new_rows.select(
            "card_group", explode(sequence(first_day, last_day)).alias("day")
        )
        stored_bucket_days = bucket_days.filter(is_in_days("day", self._seen.days()))
        return dict(
            stored_bucket_days.groupBy("day")
            .agg(sort_array(collect_set("card_group")))
            .collect()
        )

    def _near(self, df: DataFrame, new_rows: DataFrame, slots: int) -> DataFrame:
        slot = time_slot(col("trans_date"), self._reach)
        nearby_slots = new_rows.select(
            "card_key", explode(sequence(slot - slots, slot + slots)).alias("slot")
        )
        return skew_aware_join(
            df.withColumn("slot", slot),
            nearby_slots.distinct(),
            ["card_key", "slot"],
            "left_semi",
        ).drop("slot")


def _in_buckets(buckets: Sequence[int]) -> Column:
    """Build a filter that matches the sorted ``buckets`` using range predicates.

    Parquet can skip pages for each range, whereas for a long IN list it compares only the minimum and maximum.
    """
    ranges = (
        [bucket for _, bucket in run]
        for _, run in groupby(enumerate(buckets), lambda pair: pair[1] - pair[0])
    )
    return expr(
        " OR ".join(
            f"card_group >= {run[0]} AND card_group <= {run[-1]}" for run in ranges
        )
    )
