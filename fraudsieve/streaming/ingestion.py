"""Streaming ingestion of uploaded CSV lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fraudsieve.operators.uploads import check_lines
from fraudsieve.schema import AMOUNT, LABEL
from fraudsieve.sources.tables import read_table, stream_table
from fraudsieve.storage.scratch import stage, temporary_tables
from fraudsieve.storage.upload_store import PAYMENT_COLUMNS, UploadStore
from fraudsieve.streaming.runner import StreamJob


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    interval: float | None = None,
) -> DataFrame:
    """Ingest CSV lines into ``<output>/uploads`` and maintain row counts and amount statistics per file and class.

    One query parses the lines into the store. A second aggregates the store's typed payments table, so the
    statistics need no reparsing and stay consistent with the stored rows. Lines that arrive before their header
    are held in the store and loaded once it arrives.
    """
    job = StreamJob(spark, output, interval)
    store = UploadStore(spark, job.path("uploads"))

    # In the combined stream, a row with a null line_id signals a new header.
    headers = stream_table(spark, data_dir, "csv_files").select("file_id")
    input_stream = stream_table(spark, data_dir, "csv_lines").unionByName(
        headers, allowMissingColumns=True
    )

    @temporary_tables()
    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        try:
            lines, new_files = batch.persist().filter(
                "line_id IS NOT NULL"
            ), batch.filter("line_id IS NULL")
            if not new_files.isEmpty():
                lines = lines.union(
                    stage(
                        store.waiting()
                        .join(new_files, "file_id", "semi")
                        .select(*lines.columns)
                    )
                )
            store.load(
                lines, check_lines(lines, read_table(spark, data_dir, "csv_files"))
            )
        finally:
            batch.unpersist()

    file_stats = (
        spark.readStream.schema(PAYMENT_COLUMNS)
        .parquet(store.path("payments"))
        .groupBy("file_id", LABEL)
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"count({AMOUNT}) AS n_amounts"),
            expr(f"avg({AMOUNT}) AS mean_amount"),
            expr(f"min({AMOUNT}) AS min_amount"),
            expr(f"max({AMOUNT}) AS max_amount"),
        )
    )
    with job:
        job.start("uploads", input_stream.writeStream.foreachBatch(load_batch))
        job.catch_up()
        table = job.upsert("file_figures", file_stats, ["file_id", LABEL])
    return table.read()


JOBS = (stream_csv_ingest,)
