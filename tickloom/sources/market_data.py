"""Load candles and the catalog from a directory of either source data or job output.

This allows jobs to be chained: one job's ``out_dir`` is the next job's ``store_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.sources.candle_store import CandleStore
from tickloom.sources.folders import Location
from tickloom.sources.schemas import CANDLE_FIELDS, MARKET_FIELDS, RANGES_FIELD
from tickloom.sources.tables import read_table

# Output subdirectories for the candle store, the candles built from trades, and the catalog.
STORE = "store"
FEED_CANDLES = "candles"
CATALOG = "catalog"


def load_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the candle store, falling back to the source table and then to the imported feed."""
    store = CandleStore(spark, f"{data_dir}/{STORE}")
    if store.exists():
        return store.scan()
    source_path = f"{data_dir}/candles.parquet"
    feed_path = f"{data_dir}/{FEED_CANDLES}"
    if Location(spark, source_path).exists() or not Location(spark, feed_path).exists():
        return read_table(spark, data_dir, "candles")
    return (
        spark.read.schema(f"{MARKET_FIELDS}, {CANDLE_FIELDS}")
        .parquet(feed_path)
        .drop("day")
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rebuilt or merged catalog in the ``datasets`` schema, falling back to that table."""
    path = f"{data_dir}/{CATALOG}"
    if not Location(spark, path).exists():
        return read_table(spark, data_dir, "datasets")
    file_format = (
        "parquet" if Location(spark, f"{path}/*.parquet").matches() else "json"
    )
    catalog_df = spark.read.load(path, file_format, f"{MARKET_FIELDS}, {RANGES_FIELD}")
    return catalog_df.select(lit(0).cast("long").alias("dataset_id"), "*")
