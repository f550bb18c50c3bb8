"""Row-by-row delivery of JSON payloads through a caller-supplied sender.

``sender(payload: str)`` is any picklable callable (an HTTP POST, a queue
producer...); it raises to signal a failure.  Rows are sent in order and the
first failure stops the rest, which are reported as not sent; rows already
sent stay sent.  The statuses are checkpointed once, so reading the result never
sends twice.

With an ``outbox``, a shared folder, a small file is written for every payload
that the sender has taken.  A rerun, or a task that starts again after a failure,
passes over those.  Only a payload whose file couldn't be written in time can be
delivered twice.  Without an outbox a rerun sends everything again.
"""

from __future__ import annotations

from hashlib import sha256
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root
from vitrina.sources.fileio import exists, write_bytes

STATUS_SCHEMA = "key string, payload string, sent boolean, error string"


def publish_json_rows(df: DataFrame, sender: Callable[[str], object], key: str, payload: str = "payload",
                      in_order: bool = True, outbox: str | None = None) -> DataFrame:
    """Send every ``payload`` and return ``(key, payload, sent, error)``.

    With ``in_order`` the rows go through one task sorted by ``key``, which
    makes "stop at the first failure" well defined; use it for small inputs
    such as one row per report day.  Without it each partition sends its own
    rows in parallel and stops at its own first failure.  Payloads found in the
    ``outbox`` count as sent.
    """
    checkpoint_root(df.sparkSession)
    rows = df.select(F.col(key).cast("string").alias("key"), F.col(payload).alias("payload"))
    if in_order:
        rows = rows.repartition(1).sortWithinPartitions("key")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        failed = None
        for batch in batches:
            sent, errors = [], []
            for k, p in zip(batch["key"], batch["payload"]):
                if failed is not None:
                    sent.append(False)
                    errors.append("not sent: an earlier row failed")
                    continue
                try:
                    taken = outbox and f"{outbox.rstrip('/')}/{sha256(f'{k} {p}'.encode()).hexdigest()}"
                    if not (taken and exists(taken)):
                        sender(p)
                        if taken:
                            write_bytes(taken, b"")
                    sent.append(True)
                    errors.append(None)
                except Exception as exc:  # the sender's failure is recorded, not raised
                    failed = repr(exc)
                    sent.append(False)
                    errors.append(failed)
            yield pd.DataFrame({"key": batch["key"], "payload": batch["payload"], "sent": sent, "error": errors})

    return rows.mapInPandas(send, STATUS_SCHEMA).checkpoint(eager=True)
