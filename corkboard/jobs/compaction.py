"""Compact the small files of the landed topics into a few large files per day."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from corkboard.operators.ranking import with_running_total
from corkboard.sources.tables import SnapshotTable
from corkboard.sources.topics import read_all_lines, write_topic_files

TARGET_FILE_BYTES = 128 * 2**20

_GROUP_KEYS = ("topic", "partition_no", "landed_date")
_BANDS = 1024


def compact_topics(
    spark: SparkSession,
    topics_root: str,
    output: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> str:
    """Copy all lines under ``topics_root`` into files of about ``target_bytes`` and return the new root path.

    The output keeps the source layout, so any job can read it instead. Each file holds one topic, partition and
    landing date, and exceeds the target size by less than one line. The output is committed atomically as the
    current snapshot of the table at ``output``. The source files are not modified.
    """
    hash_bucket = F.pmod(F.xxhash64("file_name", "line"), F.lit(_BANDS))
    line_bytes = F.octet_length("line") + 1
    lines_df = with_running_total(
        read_all_lines(spark, topics_root),
        _GROUP_KEYS,
        hash_bucket,
        ["file_name"],
        line_bytes,
    )
    partitioned_df = lines_df.withColumn(
        "part", F.floor(F.col("weight_before") / target_bytes)
    ).repartition(*_GROUP_KEYS, "part")
    compacted_table = SnapshotTable(spark, output)
    compacted_table.commit(
        lambda root: write_topic_files(
            partitioned_df, root, F.concat_ws("-", "landed_date", "part")
        )
    )
    return compacted_table.current()[0].path
