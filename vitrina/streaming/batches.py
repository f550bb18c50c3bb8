"""What is done with the batches of streams that keep state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

ADAPTIVE = "spark.sql.adaptive.enabled"


def adaptively(batch: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``batch`` for ``foreachBatch``, with adaptive execution for the jobs that it runs.

    Spark turns it off in the session of a stream with state, which needs a fixed
    number of partitions.  Without it the ``rebalance`` hint does nothing, and every task
    writes a file into every folder.  The rows of a batch are already worked out
    from the state, so what is done with them can adapt; the setting is put back
    before the next batch is planned.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        conf = df.sparkSession.conf
        before = conf.get(ADAPTIVE)
        conf.set(ADAPTIVE, "true")
        try:
            batch(df, batch_id)
        finally:
            conf.set(ADAPTIVE, before)

    return run
