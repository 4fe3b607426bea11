"""Fault injection for testing streaming job recovery."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def run_with_failure_and_restart(
    job: Callable[[], DataFrame], failing_batch: int = 1
) -> DataFrame:
    """Fail a job after a micro-batch writes its output but before it commits, then restart the job."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(
        writer: DataStreamWriter, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        def process_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            if batch_id == failing_batch:
                raise RuntimeError("deliberate failure")

        return original_foreach_batch(writer, process_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="deliberate failure"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        job()
    return job()
