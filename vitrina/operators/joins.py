"""Equi-joins that stay balanced when one key holds a large share of rows.

Adaptive execution splits a skewed sort-merge join only when both inputs are
plain shuffles of scanned rows.  When the small side is itself an
aggregation -- one row per document number, one row per delivered file --
its partitioning comes from that aggregation and no split happens, so a key
carrying a third of the large side would land in one task.
:func:`salted_join` spreads every key of the large side over ``salts``
buckets by a hash of the row's own columns (deterministic, so a retried task
salts the same way) and copies each row of the small side once per bucket.
The small side grows ``salts``-fold, which is why it must be the side with
one or a few rows per key.  :func:`balanced_join` first measures the small
side and broadcasts it when its bytes are under a bound, salting only
beyond it.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vitrina.session import checkpoint_root

DEFAULT_SALTS = 32
NUMERIC = {"byte", "short", "integer", "long", "float", "double", "boolean", "date", "timestamp"}
# Measured bytes up to which the small side is broadcast.
BROADCAST_BYTES = 64 << 20


def _row_bytes(df: DataFrame):
    """Size of a row as an expression: its text in UTF-8 plus 16 bytes a column."""
    sizes = [F.coalesce(F.octet_length(F.col(f"`{f.name}`").cast("string")), F.lit(0)) for f in df.schema.fields
             if f.dataType.typeName() not in NUMERIC]
    return sum(sizes, F.lit(16 * len(df.columns))).cast("long")


def salted_join(large: DataFrame, small: DataFrame, large_keys: Sequence[str], small_keys: Sequence[str],
                how: str = "inner", salts: int = DEFAULT_SALTS, salt_by: Sequence[str] | None = None) -> DataFrame:
    """``large`` joined to ``small`` on ``large_keys == small_keys``.

    ``how`` is ``inner`` or ``left`` (rows of ``large`` are kept).  Output
    columns are those of ``large`` followed by those of ``small``; key names
    on the two sides must differ, or be given once if equal (then the key
    appears once, from ``large``).  ``salt_by`` names the ``large`` columns
    hashed into the bucket (default: all of them).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    same = list(large_keys) == list(small_keys)
    salt_cols = list(salt_by or large.columns)
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)).cast("int"))
    copied_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if same:
        joined = salted_large.join(copied_small, list(large_keys) + ["_salt"], how)
        keep = [c for c in small.columns if c not in large_keys]
        return joined.select(*large.columns, *keep)
    cond = [salted_large[lk] == copied_small[sk] for lk, sk in zip(large_keys, small_keys)]
    cond.append(salted_large["_salt"] == copied_small["_salt"])
    joined = salted_large.join(copied_small, cond, how)
    return joined.select(*[salted_large[c] for c in large.columns], *[copied_small[c] for c in small.columns])


def balanced_join(large: DataFrame, small: DataFrame, large_keys: Sequence[str], small_keys: Sequence[str],
                  how: str = "inner", broadcast_bytes: int = BROADCAST_BYTES, salts: int = DEFAULT_SALTS,
                  salt_by: Sequence[str] | None = None) -> DataFrame:
    """Join ``large`` to a side with one or a few rows per key, choosing the
    plan from the small side's measured size.

    The small side is materialised once with ``checkpoint()`` (it is usually
    an aggregation, so this also stops it being recomputed) and its bytes are
    added up by an observation on that same job.  Up
    to ``broadcast_bytes`` it is broadcast: the large side is not
    shuffled at all and a hot key costs nothing extra.  Beyond that the join
    is a :func:`salted_join`.
    """
    checkpoint_root(small.sparkSession)
    # The size is observed while the checkpoint is written: one job.
    observed = Observation()
    small = small.observe(observed, F.sum(_row_bytes(small)).alias("bytes")).checkpoint(eager=True)
    if (observed.get["bytes"] or 0) <= broadcast_bytes:
        if list(large_keys) == list(small_keys):
            joined = large.join(F.broadcast(small), list(large_keys), how)
            keep = [c for c in small.columns if c not in large_keys]
            return joined.select(*large.columns, *keep)
        b = F.broadcast(small)
        cond = [large[lk] == b[sk] for lk, sk in zip(large_keys, small_keys)]
        return large.join(b, cond, how).select(*[large[c] for c in large.columns], *[b[c] for c in small.columns])
    return salted_join(large, small, large_keys, small_keys, how, salts, salt_by)
