"""Merge-on-read tables with one current row per key, upserted by each micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cargoloom.streaming.runner import MicroBatch


@dataclass(frozen=True)
class KeyedTable:
    """A table that merges rows by key, taking the sum of `summed` columns and the maximum of `greatest` columns.

    Both aggregations are commutative and associative, so a batch writes only its own keys and reads
    nothing, regardless of table size. `Warehouse.read` merges the per-batch rows at read time.
    """

    name: str
    key: Sequence[str]
    summed: Sequence[str] = ()
    greatest: Sequence[str] = ()

    def upsert(self, batch: MicroBatch, updates: DataFrame) -> None:
        """Merge a batch's updates, one row per key, into the table. A retry overwrites the previous attempt."""
        if not batch.previous_stamp:
            sum_exprs = [f"sum({name}) AS {name}" for name in self.summed]
            max_exprs = [f"max({name}) AS {name}" for name in self.greatest]
            batch.warehouse.declare_key(self.name, self.key, sum_exprs + max_exprs)
        batch.fold_earlier([self.name])
        batch.append(self.name, updates)
