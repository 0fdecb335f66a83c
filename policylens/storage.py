"""Tables that a job writes on its way, in the session's shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from policylens.config import work_folder


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new shared folder and read it back.

    Later steps then start from files that any executor can read, so a lost
    executor costs a reread and not a recomputation, and Spark knows the exact
    size when it chooses how to join.
    """
    path = work_folder(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
