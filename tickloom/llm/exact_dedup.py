"""Exact deduplication: group by a 128-bit content hash, then verify by comparing bytes."""

from collections.abc import Callable, Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    unhex,
)

from tickloom.functions.partitions import lookup
from tickloom.llm.corpus import select_kept_rows, row_key, materialize_stage
from tickloom.llm.text import lower_ascii, null_to_empty

HashFunction = Callable[[Column], Column]


def hash_128(content: Column) -> Column:
    """Return the 16-byte MD5 digest. Crafted collisions are harmless, as bytes are compared too."""
    return unhex(md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fold_case: bool = False,
    content_hash: HashFunction = hash_128,
    measures: Mapping[str, HashFunction] | None = None,
) -> DataFrame:
    """Group rows with identical text and identify the row to keep in each group.

    The first pass only counts hashes. Rows that share a hash are then grouped by hash *and* bytes,
    so a collision cannot merge different texts. Both aggregations combine on the map side, and
    adaptive query execution splits skewed groups in the joins.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``row_key`` and one column for each
    of ``measures``, which are functions of the compared bytes. With ``fold_case``, those bytes are
    the text with ASCII letters lowercased.

    Null text is treated as an empty string, and texts of any length are compared in full. Repeated
    rows are each counted and returned, and exactly one row per group is ``kept``. A row with a null
    id is kept only if its group has no non-null id. Other columns are ignored, and empty input
    produces empty output.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    measures = measures or {}

    def hash_rows(df: DataFrame) -> DataFrame:
        content = (lower_ascii(null_to_empty()) if fold_case else null_to_empty()).cast(
            "binary"
        )
        return df.select("doc_id", row_key(), content.alias("content")).withColumns(
            {
                name: fn(col("content"))
                for name, fn in {"hash": content_hash, **measures}.items()
            }
        )

    texts = docs.select("doc_id", "text")
    hashes = materialize_stage(hash_rows(texts).drop("content"))
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").select("hash")
    candidate_ids = materialize_stage(
        lookup(hashes, duplicate_hashes, ["hash"]).select("doc_id").distinct()
    )

    unique_rows = lookup(hashes, candidate_ids, ["doc_id"], "left_anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long"), "kept": lit(True)}
    )
    verified_rows = _resolve_hash_collisions(
        hash_rows(lookup(texts, candidate_ids, ["doc_id"], "left_semi")), keep
    )
    columns = ["doc_id", "keep_id", "group_size", "kept", *measures, "row_key"]
    return unique_rows.select(columns).unionByName(verified_rows.select(columns))


def drop_exact_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all their original columns."""
    return select_kept_rows(docs, find_exact_duplicates(docs, **kwargs))


def _resolve_hash_collisions(candidates: DataFrame, keep: str) -> DataFrame:
    rows = materialize_stage(
        candidates.withColumn("row_number", monotonically_increasing_id())
    )
    agg_fn, nulls_last = (F.min, isnull) if keep == "smallest" else (F.max, isnotnull)
    sort_key = struct(nulls_last("doc_id").alias("rank"), "row_key", "row_number")
    groups = rows.groupBy("hash", "content").agg(
        agg_fn(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    return lookup(rows, groups, ["hash", "content"]).withColumns(
        {
            "keep_id": col("keeper.row_key.doc_id"),
            "kept": col("row_number") == col("keeper.row_number"),
        }
    )
