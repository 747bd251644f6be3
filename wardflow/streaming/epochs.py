"""Tables that micro-batches add to and that merge on read, compacted as they grow.

Every micro-batch writes its rows under its own id, so a batch that Spark repeats after a failure replaces
its first attempt. The rows are partial results (sums, time ranges, revisions) that ``merge`` turns into
one current row per key. Batches are gathered in epochs: the first batch of an epoch also writes the merged
rows of the epoch before it. Reading the newest epoch is then enough, however long the stream has run.

Layout: ``<root>/epoch=<k>/batch_id=<n>/[date=<d>/]``; the merged rows of earlier epochs have batch id -1.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.streaming import sinks

#: Batches in one epoch.
EPOCH = 50
CARRIED = -1


class EpochTable:
    """A table at ``root`` whose batches ``merge`` into its current rows.

    ``merge`` gets all columns written plus ``batch_id`` (and ``date``, if rows are partitioned by one),
    and returns the columns written. Merging its own result with later batches must give what merging all
    batches at once gives.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame],
                 by_date: bool = False, epoch: int = EPOCH):
        self.spark, self.root, self.merge, self.by_date, self.epoch = spark, root, merge, by_date, epoch

    def _write(self, rows: DataFrame, epoch: int, batch_id: int) -> None:
        writer = rows.write.mode("overwrite")
        if self.by_date:
            writer = writer.partitionBy("date")
        writer.parquet(f"{self.root}/epoch={epoch}/batch_id={batch_id}")

    def _rows(self, epoch: int) -> DataFrame | None:
        return sinks.read_log(self.spark, f"{self.root}/epoch={epoch}")

    def _open(self, batch_id: int) -> int:
        """The epoch of ``batch_id``, whose first batch carries over the merged rows of the one before."""
        epoch = batch_id // self.epoch
        if batch_id % self.epoch == 0 and epoch > 0:
            before = self._rows(epoch - 1)
            if before is not None:
                self._write(self.merge(before), epoch, CARRIED)
        return epoch

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of one micro-batch; repeating a batch replaces them. Call it for every batch."""
        self._write(rows, self._open(batch_id), batch_id)

    def written(self, batch_id: int) -> DataFrame | None:
        """The rows that ``batch_id`` itself wrote, or None if it had none."""
        return sinks.read_log(self.spark, f"{self.root}/epoch={batch_id // self.epoch}/batch_id={batch_id}")

    def before(self, batch_id: int, dates: list[str] | None = None) -> DataFrame | None:
        """The merged rows of all batches before ``batch_id``, or None; ``dates`` limits the partitions read."""
        rows = self._rows(self._open(batch_id))
        return None if rows is None else self._merged(rows.where(F.col("batch_id") < batch_id), dates)

    def through(self, batch_id: int) -> DataFrame | None:
        """The merged rows of all batches up to ``batch_id``, which must have been written, or None."""
        rows = self._rows(batch_id // self.epoch)
        return None if rows is None else self._merged(rows.where(F.col("batch_id") <= batch_id), None)

    def current(self, *columns: str) -> DataFrame | None:
        """The merged rows of all batches, or None while the table is empty.

        ``columns`` limits what is read and merged to these; the keys of ``merge`` must be among them.
        """
        log = sinks.read_log(self.spark, self.root)
        if log is None:
            return None
        newest_epoch = log.agg(F.max("epoch")).first()[0]  # null if no batch had rows
        rows = (log if newest_epoch is None else log.where(F.col("epoch") == newest_epoch)).drop("epoch")
        return self._merged(rows.select(*columns, "batch_id") if columns else rows, None)

    def _merged(self, rows: DataFrame, dates: list[str] | None) -> DataFrame:
        return self.merge(rows if dates is None else rows.where(F.col("date").isin(dates)))


def newest(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the latest batch's row of every ``key``."""
    return lambda log: sinks.newest_revision(log, list(key)).drop("batch_id")


def first(*key: str) -> Callable[[DataFrame], DataFrame]:
    """Merge by keeping the earliest batch's row of every ``key``."""
    return lambda log: sinks.first_revision(log, list(key)).drop("batch_id")
