"""Parquet writers for job outputs. Each write overwrites the previous output."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tidemark.runtime import new_run_folder
from tidemark.sources.files import Folder, claim_output


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Return ``df`` with an observation whose ``rows`` metric holds the row count after a write."""
    observation = Observation()
    return df.observe(observation, F.count("*").alias("rows")), observation


def save(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> DataFrame:
    """Write ``df`` to ``folder/name`` and return a DataFrame that reads it back."""
    path = claim_output(df.sparkSession, folder, name)
    df.write.parquet(path, mode="overwrite", compression=compression)
    return _read_with_same_schema(df, path)


def write_and_count(df: DataFrame, folder: str, name: str) -> int:
    """Write ``df`` to ``folder/name`` and return the number of rows written."""
    df, observation = observe_row_count(df)
    df.write.parquet(claim_output(df.sparkSession, folder, name), mode="overwrite")
    return observation.get["rows"]


def save_with_quarantine(
    df: DataFrame, folder: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows in a single pass and read both back.

    Rows with a null ``reason`` go to the ``status=accepted`` partition and the rest to
    ``status=quarantined``.
    """
    path = claim_output(df.sparkSession, folder, name)
    status = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    tagged_df = df.withColumn("status", status)
    writer = tagged_df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy="status")
    saved_df = _read_with_same_schema(tagged_df, path)
    is_accepted = F.col("status") == "accepted"
    return saved_df.where(is_accepted).drop("status"), saved_df.where(
        ~is_accepted
    ).drop("status")


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate DataFrame as Parquet under the shared folder.

    Unlike a checkpoint, the result is compressed and supports column pruning. The files are
    deleted when the application exits.
    """
    path = new_run_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    Folder(df.sparkSession, path).remove_at_exit()
    return _read_with_same_schema(df, path)


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
