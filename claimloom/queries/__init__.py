"""Named queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

The directory stores each table as ``NAME.parquet`` and is treated as read-only. A query that runs
a job writes to a new directory under ``spark.checkpoint.dir`` and reads its result from there.
"""

from datetime import datetime, timezone

# Default cutoff between the stored tables and the unconsumed messages.
AS_OF = datetime(2025, 6, 30, 12, tzinfo=timezone.utc)

# Default end of the drift baseline, which covers all data before this timestamp.
BASELINE_END = datetime(2025, 6, 27, tzinfo=timezone.utc)
