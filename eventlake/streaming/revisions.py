"""A change log of quake revisions, kept up to date as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.loads.batch import read_stored
from eventlake.operators.versions import latest_by
from eventlake.streaming.jobs import run_available
from eventlake.streaming.source import landed_lines, parse_rows


def revision_batch(lines: DataFrame, epoch: int, root: str, landing_log: DataFrame, least_change: float) -> None:
    """Log the revisions of one micro-batch that change the magnitude by ``least_change`` or more.

    ``versions`` remembers each version that was newer than all before it; the
    greatest of an event is the one to compare with.  A micro-batch writes only
    its own partitions and reads those of earlier ones, so a replay changes
    nothing.  Rows without an id, a magnitude or a version time take no part.
    """
    spark = lines.sparkSession
    landed = parse_rows(lines, "quake").select("batch_id", "id", "updated", "mag").dropna()
    rows = landed.join(landing_log.select("batch_id", "landed_at"), "batch_id", "left").withColumn("is_new", F.lit(True))
    stored = read_stored(spark, f"{root}/versions")
    if stored is not None:
        earlier = stored.where(F.col("epoch") < epoch).join(landed.select("id"), "id", "left_semi")
        kept = latest_by(earlier, "id", ["updated"], ["updated", "mag"]).withColumn("is_new", F.lit(False))
        rows = rows.unionByName(kept, allowMissingColumns=True)
    in_order = Window.partitionBy("id").orderBy("is_new", "landed_at", "batch_id", "updated", "mag")
    newest_before = F.max("updated").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    versions = rows.withColumn("newest_before", newest_before).where("newest_before IS NULL OR updated > newest_before")
    versions = versions.select(
        "id",
        "updated",
        F.lag("updated").over(in_order).alias("previous_updated"),
        F.lag("mag").over(in_order).alias("previous_mag"),
        "mag",
        "batch_id",
        "is_new",
    )
    folder = f"{root}/versions/epoch={epoch}"
    versions.where("is_new").drop("is_new").write.mode("overwrite").parquet(folder)
    change = F.round(F.col("mag").cast("double") - F.col("previous_mag").cast("double"), 4)
    changes = spark.read.parquet(folder).withColumn("mag_change", change).where(F.abs("mag_change") >= least_change)
    changes.write.mode("overwrite").parquet(f"{root}/changes/epoch={epoch}")


def revision_stream(
    spark: SparkSession, landing: str, root: str, landing_log: DataFrame, checkpoint: str, least_change: float = 0.5
) -> None:
    stream = landed_lines(spark, landing)
    run_available(stream, checkpoint, lambda df, epoch: revision_batch(df, epoch, root, landing_log, least_change))


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/changes").select(
        "id", "updated", "previous_updated", "previous_mag", "mag", "mag_change", "batch_id"
    )
