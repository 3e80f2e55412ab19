"""Stream newly landed sales files into the raw sales table until none are left.

The source is a folder of landing manifests (Parquet rows of ``file_name, feed,
week_idx, landed_at``) that the landing process appends to as files arrive.  A file
stream over it with ``trigger(availableNow=True)`` processes everything available in
micro-batches and stops; its checkpoint records which manifests were consumed, so a
stopped job resumes where it left off and never applies a manifest twice.

Each micro-batch (``foreachBatch``) applies its files like the weekly load: parse and
validate them, log every attempt, and replace a (feed, week) partition only with a
loadable file that landed later than the delivery currently loaded for that week.
Only the files of a micro-batch are opened, so what a run reads grows with what has landed.

Replaying a batch after a failure is harmless: the partition rewrite is idempotent
and an already applied file is not later than itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.config import DEFAULT_CONFIG, RetailConfig
from tillroll.plans.loads import RAW_OUT, Workspace, apply_deliveries, read_raw
from tillroll.sources import landing
from tillroll.sources.deliveries import read_delivery_files

MANIFEST_SCHEMA = "file_name STRING, feed STRING, week_idx INT, landed_at TIMESTAMP_NTZ"


def ingest_available(spark: SparkSession, manifest_dir: str, delivery_dir: str, ws: Workspace, checkpoint_dir: str,
                     max_files_per_trigger: int = 1, cfg: RetailConfig = DEFAULT_CONFIG) -> DataFrame:
    """Process every available manifest in micro-batches, then stop; return the raw table.

    ``delivery_dir`` holds the delivered gzip files at the ``file_name`` of their manifest rows.
    """
    stream = (spark.readStream.schema(MANIFEST_SCHEMA)
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(manifest_dir))

    def apply_batch(batch: DataFrame, epoch_id: int) -> None:
        # Within a batch, files are applied in arrival order by picking the latest per week.
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        # Names of one micro-batch: as many as its manifests list.
        names = [row["file_name"] for row in batch.select("file_name").distinct().collect()]
        apply_deliveries(spark, batch, read_delivery_files(spark, delivery_dir, names), ws, f"stream-{epoch_id}", stamp, cfg)

    query = (stream.writeStream.foreachBatch(apply_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    raw = read_raw(spark, ws)
    if raw is None:
        return spark.createDataFrame([], landing.RAW_SCHEMA).select(*RAW_OUT)
    return raw.select(*RAW_OUT)
