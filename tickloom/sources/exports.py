"""Export archived runs as JSON files using the trading server's field names."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, to_json

from tickloom.functions.partitions import lookup
from tickloom.functions.times import epoch_seconds
from tickloom.sources.archive import Archive
from tickloom.sources.schemas import PRICE_COLUMNS, PRICE_FIELDS, RUN_KEYS

# Each section's schema, excluding run_id. TIME_FIELDS gives each section's timestamp field.
SECTION_FIELDS = {
    "stratCandles": f"start bigint, {PRICE_FIELDS}",
    "stratUpdates": "date bigint, indicators map<string, double>",
    "trades": "trade_seq bigint, date bigint, action string, amount double, balance double",
    "roundtrips": "entryAt bigint, exitAt bigint, entryBalance double, exitBalance double",
}
TIME_FIELDS = dict(zip(SECTION_FIELDS, ("start", "date", "date", "entryAt")))
ALL_SECTIONS = tuple(SECTION_FIELDS)


def build_section_records(
    archive: Archive, candle_fields: Sequence[str] = PRICE_COLUMNS
) -> dict[str, DataFrame]:
    """Return deduplicated records for known runs by section, with timestamps as epoch seconds."""
    if unknown_fields := sorted(set(candle_fields) - set(PRICE_COLUMNS)):
        raise ValueError(f"unknown candle fields: {', '.join(unknown_fields)}")
    deduplicated = archive.distinct()
    records = {
        "stratCandles": deduplicated.candles.select(
            "run_id", epoch_seconds("start").alias("start"), *candle_fields
        ),
        "stratUpdates": deduplicated.indicators.withColumn(
            "date", epoch_seconds("date")
        ),
        "trades": deduplicated.trades.withColumn("date", epoch_seconds("date")),
        "roundtrips": deduplicated.roundtrips.select(
            "run_id",
            epoch_seconds("entry_at").alias("entryAt"),
            epoch_seconds("exit_at").alias("exitAt"),
            col("entry_balance").alias("entryBalance"),
            col("exit_balance").alias("exitBalance"),
        ),
    }
    run_ids_df = archive.runs.select("run_id")
    return {name: lookup(df, run_ids_df, RUN_KEYS) for name, df in records.items()}


def export_archive(
    archive: Archive,
    path: str,
    sections: Sequence[str] = ALL_SECTIONS,
    candle_fields: Sequence[str] = PRICE_COLUMNS,
) -> None:
    """Write the archive as JSON Lines, with one ``section=NAME`` partition per section.

    All sections are written in a single overwrite, so no stale sections from a prior export remain.
    """
    if not sections or set(sections) - set(ALL_SECTIONS):
        raise ValueError(f"choose one or more sections of: {', '.join(ALL_SECTIONS)}")
    json_line = to_json(struct("*"), {"ignoreNullFields": "false"})
    section_dfs = [
        df.select(json_line.alias("value"), lit(section).alias("section"))
        for section, df in build_section_records(archive, candle_fields).items()
        if section in sections
    ]
    writer = reduce(DataFrame.unionByName, section_dfs).write.partitionBy("section")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)


def read_section(spark: SparkSession, path: str, section: str) -> DataFrame:
    """Read one section of an export. Candle fields that were not exported are null."""
    schema = f"run_id bigint, {SECTION_FIELDS[section]}, section string"
    records_df = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    return records_df.filter(col("section") == section).drop("section")


def summarize_export(runs: DataFrame, path: str, sections: Sequence[str]) -> DataFrame:
    """Return the record count and time range of the exported files per run and section."""
    timestamp_dfs = [
        read_section(runs.sparkSession, path, section).select(
            "run_id",
            lit(section).alias("section"),
            col(TIME_FIELDS[section]).alias("time"),
        )
        for section in sections
    ]
    stats_df = (
        reduce(DataFrame.unionByName, timestamp_dfs)
        .groupBy("run_id", "section")
        .agg(
            count("*").alias("records"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    expected_df = runs.select("run_id", explode(lit(list(sections))).alias("section"))
    return expected_df.join(stats_df, ["run_id", "section"], "left").fillna(
        0, ["records"]
    )
