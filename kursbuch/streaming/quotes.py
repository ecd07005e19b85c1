"""The price feed as a stream: keep the daily prices table current per micro-batch.

Landed quote files are read with the file stream source; each micro-batch is
merged into the month-partitioned prices table exactly as the batch upsert
does (greatest (quote_ts, loaded_at, close_eur) per ticker and day).  Nothing
is dropped for lateness: a late or restated quote rewrites its own month.
The source's checkpoint records the files consumed; a micro-batch replayed
after a stop merges the same rows again, which changes nothing, so the table
is exactly-once in effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kursbuch.plans.incremental import merge_candidates, read_prices_table
from kursbuch.storage import ensure_checkpoint_dir

QUOTES_SCHEMA = ("ticker string, quote_ts timestamp_ntz, close_eur double, "
                 "loaded_at timestamp_ntz, batch_id bigint")


def run_quotes_stream(spark: SparkSession, landing: str, table_dir: str, checkpoint: str,
                      files_per_trigger: int = 500, schema: str = QUOTES_SCHEMA) -> DataFrame:
    """Consume every landed quote file not yet consumed, then return the prices table.

    Runs with an available-now trigger: all files present are processed in
    micro-batches of at most ``files_per_trigger`` files and the query stops;
    run it again (or on a schedule) to pick up new files from the checkpoint.
    """
    ensure_checkpoint_dir(spark)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        merge_candidates(batch.sparkSession, table_dir, batch)

    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_prices_table(spark, table_dir)
