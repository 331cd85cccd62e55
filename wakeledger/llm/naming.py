"""Assign integer IDs to byte strings by sorting. IDs are equal if and only if the bytes are."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, xxhash64
from pyspark.sql.types import StructType

from wakeledger.llm.staging import limit_arrow_batch_size, stage
from wakeledger.operators.in_task import runs_in_task

_IDS_PER_PARTITION = 2**40


def assign_content_ids(df: DataFrame) -> DataFrame:
    """Replace the binary ``content`` column with an integer ID in the ``name`` column.

    IDs are only comparable within one call. The only other input column is the ``item`` struct,
    which identifies the record that the content belongs to. A hash serves as a short leading sort
    key, but equality is decided by the bytes alone. ``item`` breaks ties in range partitioning, so
    very frequent content does not cause skew. Each partition assigns IDs to its own runs of equal
    content and reports the runs at its boundaries. Runs that span partitions are then remapped to
    their smallest ID.
    """
    sorted_df = (
        limit_arrow_batch_size(df)
        .withColumn("route", xxhash64("content"))
        .repartitionByRange("route", "item")
        .sortWithinPartitions("route", "content")
    )
    schema = StructType().add("item", df.schema["item"].dataType).add("name", "long")
    with_ids = stage(
        sorted_df.mapInArrow(_assign_run_ids, schema.add("end_content", "binary"))
    )

    # Two rows per partition, unless there is a hash collision at a partition boundary.
    id_mapping = with_ids.filter("end_content IS NOT NULL").select(
        "name",
        F.min("name").over(Window.partitionBy("end_content")).alias("first_name"),
    )
    return (
        with_ids.filter("end_content IS NULL")
        .join(broadcast(stage(id_mapping.filter("first_name < name"))), "name", "left")
        .select("item", coalesce("first_name", "name").alias("name"))
    )


@runs_in_task
def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last_id = TaskContext.get().partitionId() * _IDS_PER_PARTITION
    last_content = first_hash = boundary_runs = None
    for batch in batches:
        contents = batch["content"]
        hashes = batch["route"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = contents[0].as_py() != last_content
        is_run_start[1:] = pc.not_equal(contents[1:], contents[:-1]).to_numpy(
            zero_copy_only=False
        )
        ids = last_id + np.cumsum(is_run_start)
        last_id = ids[-1]
        last_content = contents[-1].as_py()
        null_contents = pa.nulls(len(batch), pa.binary())
        yield pa.record_batch(
            {"item": batch["item"], "name": ids, "end_content": null_contents}
        )

        runs = batch.append_column("name", pa.array(ids)).filter(is_run_start)
        if boundary_runs is None:
            first_hash = hashes[0]
        else:
            runs = pa.concat_batches([boundary_runs, runs])
        boundary_runs = runs.filter(
            pc.is_in(runs["route"], pa.array([first_hash, hashes[-1]]))
        )
    if boundary_runs is not None:
        yield pa.record_batch(
            {
                "item": boundary_runs["item"],
                "name": boundary_runs["name"],
                "end_content": boundary_runs["content"],
            }
        )
