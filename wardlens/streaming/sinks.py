"""Streaming sinks that write to a warehouse without losing or duplicating rows on restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wardlens.operators.changes import diff_by_key
from wardlens.operators.joins import lookup_join
from wardlens.operators.skew import fits_broadcast
from wardlens.sources.scratch import materialize, scratch_scope
from wardlens.sources.tables import Table
from wardlens.sources.warehouse import Warehouse


def write_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write: Callable[[DataFrame, str], None],
    compacting: Sequence[Table] = (),
) -> DataStreamWriter:
    """Call `write` with each micro-batch and a label that stays the same if the batch is replayed after a restart.

    The checkpoint is stored in the warehouse so that it can't be lost or reused independently of the target table.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            write(batch_df, f"batch{batch_id}")
        for table_to_compact in compacting:
            warehouse.tidy(table_to_compact)

    checkpoint_path = f"{warehouse.root}/_streams/{table.name}"
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )


def maintain_incremental_view(
    stream: DataFrame,
    warehouse: Warehouse,
    *,
    condense: Callable[[DataFrame], DataFrame],
    history: Table,
    per: Sequence[str],
    derive: Callable[[DataFrame], DataFrame],
    result: Table,
) -> DataStreamWriter:
    """Incrementally maintain `result`, computed independently per `per` group. Late data can update or retract rows.

    Each batch is reduced with `condense` and appended to `history`. `derive` then recomputes the result for the
    affected groups, and only the diff is written. The history is a table rather than streaming state because it
    never expires and a single group can be too large for one task. Bucket both tables by `per` so that each batch
    reads only the buckets of its affected groups.
    """

    def merge_batch(batch_df: DataFrame, batch_label: str) -> None:
        appended_df = warehouse.append(history, condense(batch_df), batch_label)
        affected_keys_df = appended_df.select(*per).distinct()
        if not fits_broadcast(affected_keys_df):
            affected_keys_df = materialize(affected_keys_df)

        def read_affected_rows(table: Table) -> DataFrame:
            return warehouse.read_subset(
                table,
                lambda df: lookup_join(
                    df, affected_keys_df, per, table.key[-1], "left_semi"
                ),
                near=affected_keys_df,
            )

        changes_df = diff_by_key(
            read_affected_rows(result), derive(read_affected_rows(history)), result.key
        )
        warehouse.merge(result, changes_df, remove_if="removed")

    return write_batches(
        stream, warehouse, result, merge_batch, compacting=[history, result]
    )
