"""Tables written in numbered batches, so that rerunning a step is idempotent."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.folders import Location
from tickloom.sources.tables import create_empty_table, write_table

_COMPLETE = "_COMPLETE"


class BatchTable:
    """A Parquet table with one ``batch=N`` directory per write.

    A batch is committed once it is marked complete, and writing it again overwrites it. If no
    ``schema`` is given, it is inferred from the files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.schema = schema

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = Location(self.spark, f"{self.path}/batch=*/{_COMPLETE}").matches()
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write and commit one batch, and return it read back from storage."""
        written_df = write_table(rows, self.folder(batch_id), partition_by)
        self.mark_complete(batch_id)
        return written_df

    def mark_complete(self, batch_id: int) -> None:
        Location(self.spark, f"{self.folder(batch_id)}/{_COMPLETE}").touch()

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids and not self.schema:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        if not batch_ids:
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(
            *map(self.folder, batch_ids), mergeSchema=len(batch_ids) > 1
        )

    def newest_parts(
        self, partition_columns: Sequence[str]
    ) -> dict[tuple[str, ...], str]:
        """Map each partition's values to the path of its latest committed version."""
        committed, latest = set(self.batches()), {}
        pattern = "/".join(f"{name}=*" for name in ("batch", *partition_columns))
        for match in Location(self.spark, f"{self.path}/{pattern}").matches():
            segments = match.split("/")[-len(partition_columns) - 1 :]
            batch_id, *values = (segment.partition("=")[2] for segment in segments)
            if int(batch_id) in committed:
                version = int(batch_id), "/".join([self.path, *segments])
                latest[tuple(values)] = max(version, latest.get(tuple(values), version))
        return {values: path for values, (_, path) in latest.items()}

    def read_parts(self, partitions: Mapping[tuple[str, ...], str]) -> DataFrame:
        """Read the given partitions from :meth:`newest_parts`, including the partition columns."""
        if not partitions:
            return create_empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partitions.values()).drop("batch")
