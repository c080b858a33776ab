"""Configurable thresholds, most of which only affect the choice of execution strategy.

Each is an ordinary Spark setting, so ``spark-submit --conf`` and ``spark.conf.set`` both work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a broadcast table. Larger tables use a salted shuffle join.
BROADCAST_BYTES = Setting("spark.cairnway.broadcastBytes", 64 * 1024 * 1024)

# Minimum row count for a hot key. Smaller keys are never split, however skewed the input is.
HOT_KEY_ROWS = Setting("spark.cairnway.hotKeyRows", 50_000)

# Approximate number of rows that a NumPy step holds in memory at once.
BLOCK_ROWS = Setting("spark.cairnway.blockRows", 1_000_000)

# CSV files larger than this are split across tasks, even if they may have multiline fields.
LONG_FILE_BYTES = Setting("spark.cairnway.longFileBytes", 64 * 1024 * 1024)

# Maximum CSV record size. A longer record nearly always means an unclosed quote and fails the job.
LONGEST_RECORD_BYTES = Setting("spark.cairnway.longestRecordBytes", 16 * 1024 * 1024)

# Number of salts per join key when a stream joins a table too large to broadcast.
# 0 means the square root of the number of shuffle tasks.
STREAM_SALTS = Setting("spark.cairnway.streamSalts", 0)

# Number of buckets in a new streaming state table. 0 means one per core.
STATE_BUCKETS = Setting("spark.cairnway.stateBuckets", 0)

# Maximum absolute value of a valid message timestamp, in epoch seconds. Defaults to the full
# timestamp range. Use 253402300799 (the end of the year 9999) to reject epoch milliseconds sent by
# mistake, as a single such value would permanently close every window of a stream.
MOST_EPOCH_SECONDS = Setting("spark.cairnway.mostEpochSeconds", 2**63 // 1_000_000)
