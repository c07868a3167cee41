"""Join helpers, and intermediates that several passes read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a per-key table to a large one, which is shuffled only if the table is too big to broadcast.

    The small side is persisted and computed first. Spark then knows its size in
    bytes and broadcasts it up to ``spark.sql.autoBroadcastJoinThreshold``.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    small.count()
    return large.join(small, on=on, how=how)


def write_intermediate(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage like a checkpoint, and later passes read only the
    columns they use.  Each call writes a new folder of its own.
    """
    import uuid

    from courtrate.session import state_path

    path = state_path(df.sparkSession, "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Persist a DataFrame reused within one job (memory, spilling to disk).

    Lost blocks are recomputed from lineage, so executor loss is survived.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and cut its lineage with a reliable checkpoint.

    Used where several passes read the same expensive intermediate (parsed
    rows feed two statistics passes and the final scoring).  The checkpoint is
    written to the shared folder named by ``spark.checkpoint.dir``, so a lost
    executor costs a re-read, not a recomputation from raw text.
    """
    from courtrate.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
