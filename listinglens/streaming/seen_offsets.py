"""Drop landed copies of topic positions, with state that stays small.

A copy may land at any later time, so every position seen must be remembered.
Positions are remembered as ranges: where the topic has no gaps, a whole block of
positions takes one range.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

# Positions whose ranges are kept together, by one task.
BLOCK = 4096
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def merge_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges (both ends included, in order) with ``offsets`` added."""
    low = np.concatenate([starts, offsets])
    high = np.concatenate([ends, offsets])[np.argsort(low, kind="stable")]
    low = np.sort(low)
    begins = np.concatenate([[True], low[1:] > np.maximum.accumulate(high)[:-1] + 1])
    return low[begins], np.maximum.reduceat(high, np.flatnonzero(begins))


def in_ranges(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    at = np.searchsorted(starts, offsets, side="right") - 1
    return (at >= 0) & (offsets <= np.concatenate([ends, [-1]])[at])


class FirstSeen(StatefulProcessor):
    """Passes on the first row of every position and remembers the positions of its block."""

    def __init__(self, offset_col: str, columns: list[str]):
        self.offset_col, self.columns = offset_col, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(part, np.int64) for part in (self.seen.get() if self.seen.exists() else ([], [])))
        for batch in rows:
            offsets = batch[self.offset_col].to_numpy(np.int64)
            new = ~in_ranges(starts, ends, offsets) & ~batch[self.offset_col].duplicated().to_numpy()
            if new.any():
                starts, ends = merge_ranges(starts, ends, offsets[new])
                yield batch.loc[new, self.columns]
        self.seen.update((starts.tolist(), ends.tolist()))


def use_large_state(spark: SparkSession) -> None:
    """Queries that this session starts from now on keep their state on disk, in RocksDB."""
    spark.conf.set(STATE_STORE, _ROCKSDB)


def first_seen(stream: DataFrame, offset_col: str = "msg_offset") -> DataFrame:
    """The first row of every position of ``stream``, whenever copies of it land.

    The ranges lie in the checkpoint of the query that reads the result, so a restart
    delivers nothing twice.  They need Spark's RocksDB state store, which is set for
    queries that this session starts from now on.
    """
    use_large_state(stream.sparkSession)
    blocks = stream.withColumn("_block", F.floor(F.col(offset_col) / BLOCK))
    # Spark also starts the processor beside the driver, where shipped packages aren't on the path.
    this = sys.modules[__name__]
    cloudpickle.register_pickle_by_value(this)
    try:
        return blocks.groupBy("_block").transformWithStateInPandas(
            FirstSeen(offset_col, stream.columns), stream.schema, "append", "none")
    finally:
        cloudpickle.unregister_pickle_by_value(this)
