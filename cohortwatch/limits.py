"""Size thresholds for choosing between equivalent query plans.

Each is a regular Spark config setting. Exceeding a threshold selects a plan with more shuffles;
it never causes rows to be dropped.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
MAX_GROUP_ROWS = Limit("spark.cohortwatch.maxGroupRows", 100_000)

# Target rows per partition for collected groups and for tables that shrink with each iteration.
ROWS_PER_TASK = Limit("spark.cohortwatch.rowsPerTask", 200_000)

# Maximum measured, uncompressed size of a table that can be broadcast.
MAX_BROADCAST_BYTES = Limit("spark.cohortwatch.maxBroadcastBytes", 32 * 1024 * 1024)

# Up to this many cohorts, all cells of a report row are stored in a single Spark row.
MAX_COHORT_COLUMNS = Limit("spark.cohortwatch.maxCohortColumns", 1000)

# Sets with more members than this are split into tiles before generating pairs.
MAX_TILE_MEMBERS = Limit("spark.cohortwatch.maxTileMembers", 128)
