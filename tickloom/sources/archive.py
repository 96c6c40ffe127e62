"""The archive of completed backtests: five tables keyed by ``run_id``."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.batches import BatchTable
from tickloom.sources.tables import read_table, write_tables


@dataclass(frozen=True)
class Archive:
    """Backtest runs with their input candles, indicator values, trades and round trips."""

    runs: DataFrame
    candles: DataFrame
    indicators: DataFrame
    trades: DataFrame
    roundtrips: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Archive":
        """Read the ``result_*`` tables from ``data_dir``."""
        return cls(
            *[
                read_table(spark, data_dir, f"result_{field.name}")
                for field in fields(cls)
            ]
        )

    @classmethod
    def newest(cls, spark: SparkSession, path: str) -> "Archive | None":
        """Read the latest version published under ``path``, or return None if there is none."""
        versions = BatchTable(spark, path)
        committed = versions.batches()
        return cls.read(spark, versions.folder(committed[-1])) if committed else None

    def publish(self, path: str) -> "Archive":
        """Write the tables as a new version under ``path`` and return them read back from storage.

        The version is committed only after all five tables are written, so readers never see a
        mix of old and new rows.
        """
        versions = BatchTable(self.runs.sparkSession, path)
        version = versions.next_batch()
        tables = {f"result_{name}.parquet": df for name, df in vars(self).items()}
        written_tables = write_tables(versions.folder(version), **tables)
        versions.mark_complete(version)
        return Archive(*written_tables.values())

    def distinct(self) -> "Archive":
        """Deduplicate the tables.

        Rows that share a deduplication key are exact copies. Indicator rows are already unique.
        """
        return Archive(
            self.runs,
            self.candles.dropDuplicates(["run_id", "start"]),
            self.indicators,
            self.trades.distinct(),
            self.roundtrips.dropDuplicates(["run_id", "entry_at"]),
        )
