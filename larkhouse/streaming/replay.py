"""Backfill a streaming job by replaying historical data in arrival order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampNTZType

from larkhouse.functions.times import to_micros
from larkhouse.session import map_concurrently
from larkhouse.sources import files
from larkhouse.streaming.base import TableStream, read_inbox


def replay(
    job: TableStream, history: Mapping[str, DataFrame], num_batches: int = 3
) -> DataFrame:
    """Replay history into a new job's inbox in batches of roughly equal size, and return the job's output table.

    After each batch, the job resumes from its checkpoint and processes all available data, as a scheduled
    run would. It can then continue with live files in the same inbox. An interrupted replay can be rerun
    with the same arguments.
    """
    spark, inbox = job.spark, job.inbox
    # Batch boundaries are approximate quantiles, so persist them to ensure that a restart uses the same ones.
    boundaries_path = f"{job.folder}/history_cuts"
    batch_expr = files.read_small_file(spark, boundaries_path) or _delivery_number_expr(
        history[job.inputs[0]], job.arrival_order, num_batches
    )
    files.write_note(spark, boundaries_path, batch_expr)

    with files.own_folder(spark, f"{inbox}.waiting") as staging_folder:

        def stage_input(name: str) -> None:
            batched_df = history[name].selectExpr("*", f"{batch_expr} AS delivery")
            batched_df.write.parquet(f"{staging_folder}/{name}", partitionBy="delivery")

        map_concurrently(spark, job.inputs, stage_input)
        streams = [read_inbox(spark, inbox, name) for name in job.inputs]
        for batch_index in range(num_batches):
            for name in job.inputs:
                staged_path, inbox_path = (
                    f"{staging_folder}/{name}/delivery={batch_index}",
                    f"{inbox}/{name}/history-{batch_index}",
                )
                if files.exists(spark, staged_path) and not files.exists(
                    spark, inbox_path
                ):
                    files.rename(spark, staged_path, inbox_path)
            job.start(*streams).awaitTermination()
    return job.result()


def _delivery_number_expr(df: DataFrame, order_column: str, num_batches: int) -> str:
    order_expr = (
        to_micros(order_column)
        if df.schema[order_column].dataType == TimestampNTZType()
        else order_column
    )
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.selectExpr(f"{order_expr} AS position").approxQuantile(
            "position", probabilities, 0.01
        )
        if probabilities
        else []
    )
    return " + ".join(
        ["0", *(f"int({order_expr} > {int(boundary)})" for boundary in boundaries)]
    )
