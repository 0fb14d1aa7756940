"""Validate landed lines, separating those the batch job can use from those quarantined for review."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corkboard.operators.decoding import validate_lines
from corkboard.sources.tables import SnapshotTable


class QuarantineResult(NamedTuple):
    accepted: DataFrame
    quarantined: DataFrame


def quarantine_lines(lines_df: DataFrame, output: str) -> QuarantineResult:
    """Write valid lines to ``verdict=accepted`` and invalid lines, with their reason, to ``verdict=quarantined``.

    Both partitions are written in a single pass and a single commit to the snapshot table at ``output``, so
    every line ends up in exactly one of them.
    """
    verdict = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = validate_lines(lines_df).withColumn("verdict", verdict)
    table = SnapshotTable(lines_df.sparkSession, output)
    table.commit(validated_df.write.partitionBy("verdict").parquet)

    snapshot_df = table.read(validated_df.schema)
    return QuarantineResult(
        accepted=snapshot_df.filter(F.col("verdict") == "accepted").drop(
            "verdict", "reason"
        ),
        quarantined=snapshot_df.filter(F.col("verdict") == "quarantined").drop(
            "verdict"
        ),
    )
