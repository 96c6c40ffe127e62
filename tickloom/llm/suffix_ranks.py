"""Rank suffixes across many texts by prefix doubling, up to the length needed to detect repeats.

Two positions have the same rank at length ``h`` if and only if their next ``h`` bytes are equal.
Each position's rank is paired with the rank ``step`` positions ahead; sorting and reranking the
pairs gives the ranks at ``h + step``. Positions with a unique rank stay unique and are dropped.

One row per position would be dozens of times larger than the text. Within a repeated passage, ranks
increase by one per byte, so they are run-length encoded as *runs*: the ranks (``family``, r) for r
in [``low``, ``high``) occur in the chunk ``piece`` at positions r - s, for each s in ``shifts``.
Text that repeats a short phrase therefore takes one row rather than one per repetition.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tickloom.functions.partitions import lookup, spread
from tickloom.llm.corpus import materialize_stage
from tickloom.llm.minimizers import find_minimizer_runs
from tickloom.llm.ragged import (
    from_byte_buffer,
    to_byte_buffer,
    ranges,
    split_batches_by_size,
)
from tickloom.sources.scratch import release_materialized

INITIAL_PREFIX_LENGTH = 64
_CELL_HEADROOM = 8
# Cells with at most this many positions are never worth splitting across tasks.
_SMALL_CELL_THRESHOLD = 20_000
_NUM_SALTS = 8
_PIECE_STRIDE = 1 << 32
_RUNS_SCHEMA = "piece long, family long, low long, high long, shifts array<long>"
_PAIRS_SCHEMA = "piece long, first long, second long, gap long, low long, high long, shifts array<long>"


def find_repeated_starts(
    chunks: DataFrame, lengths: Sequence[int], cell_positions: int = 500_000
) -> DataFrame:
    """Find the ranges of positions in each chunk's ``content`` whose next ``length`` bytes repeat.

    Results are returned for each of the ascending ``lengths``. Every substring of the first length
    must belong to exactly one chunk (``piece``). If a chunk continues the one numbered before it,
    ``distance`` is the offset between their starts. A task holds about ``cell_positions`` positions
    in memory at once.
    """
    n_bytes = chunks.agg(F.sum(octet_length("content"))).first()[0] or 0
    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    positions_per_task = min(
        cell_positions, max(n_bytes // n_partitions, _SMALL_CELL_THRESHOLD)
    )
    n_groups = _CELL_HEADROOM * (n_bytes // positions_per_task + 1)

    def apply_by_chunk(
        runs: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        grouped = spread(
            runs.withColumn("group", pmod(xxhash64("piece"), n_groups)), "group"
        )
        return grouped.groupBy("group").applyInArrow(
            lambda table: kernel(table), schema
        )

    prefix_length = min(-(-lengths[0] // 4), INITIAL_PREFIX_LENGTH)
    stage = materialize_stage(_split_by_minimizer(chunks, prefix_length, n_groups))
    runs, results = _compute_initial_ranks(stage, prefix_length, positions_per_task), []
    for length in lengths:
        if results:
            runs = runs.unionByName(
                _next_chunk_head_ranks(runs, chunks, length - prefix_length)
            )
        while prefix_length < length:
            step = min(prefix_length, length - prefix_length)
            pairs = apply_by_chunk(
                runs, partial(_build_rank_pairs, step=step), _PAIRS_SCHEMA
            )
            pairs_with_ids = pairs.withColumn("run", monotonically_increasing_id())
            prev_stage = stage
            stage = materialize_stage(pairs_with_ids)
            release_materialized(prev_stage)
            runs, prefix_length = _rerank(stage), prefix_length + step
        if length < lengths[-1]:
            prev_stage, stage = stage, materialize_stage(runs)
            release_materialized(prev_stage)
            runs = stage
        starts = apply_by_chunk(
            runs, _ranked_positions, "piece long, start long, stop long"
        )
        results.append(materialize_stage(starts).withColumn("length", lit(length)))
    release_materialized(stage)
    return reduce(DataFrame.union, results)


def merge_ranges(df: DataFrame, key: str, *group_cols: str) -> DataFrame:
    """Merge overlapping or adjacent [``start``, ``stop``) ranges per ``key`` and ``group_cols``.

    Each ``key`` value must have a bounded number of rows, such as those of a single text.
    """
    window = Window.partitionBy(key, *group_cols).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = df.repartition(key).withColumn(
        "opening", when(prev_max_stop >= col("start"), None).otherwise(col("start"))
    )
    merged_start = F.max("opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    grouped = with_boundaries.withColumn("start", merged_start).groupBy(
        key, *group_cols, "start"
    )
    return grouped.agg(F.max("stop").alias("stop"))


def _next_chunk_head_ranks(
    runs: DataFrame, chunks: DataFrame, lookahead: int
) -> DataFrame:
    """Map the ranks of each chunk's first ``lookahead`` positions onto the preceding chunk."""
    continuations = chunks.filter(isnotnull("distance")).select("piece", "distance")
    heads = runs.join(continuations, "piece").withColumn("shift", explode("shifts"))
    return heads.select(
        (col("piece") - 1).alias("piece"),
        "family",
        "low",
        least("high", col("shift") + lookahead).alias("high"),
        array(col("shift") - col("distance")).alias("shifts"),
    ).filter("low < high")


def _build_rank_pairs(runs: pa.Table, step: int) -> pa.Table:
    """Intersect runs with themselves shifted back by ``step``; each overlap is a run of pairs."""
    chunk_ids, start, stop, family, shift = _sort_runs_by_position(runs)
    start, stop, family, shift = _merge_adjacent_ranges(start, stop, family, shift)
    overlap_start = np.union1d(start, start - step)
    left, right = (
        np.searchsorted(start, overlap_start + offset, "right") - 1
        for offset in (0, step)
    )
    overlap_stop = np.minimum(stop[left], stop[right] - step)
    low = overlap_start % _PIECE_STRIDE + shift[left]
    pairs = {
        "piece": chunk_ids[start[left] // _PIECE_STRIDE],
        "first": family[left],
        "second": family[right],
        "gap": shift[right] - shift[left],
        "low": low,
        "high": low + overlap_stop - overlap_start,
    }
    overlaps = pa.table(pairs | {"shift": shift[left]}).filter(
        (left >= 0) & (overlap_start < overlap_stop)
    )
    grouped = overlaps.group_by(list(pairs), use_threads=False).aggregate(
        [("shift", "list")]
    )
    return grouped.rename_columns({"shift_list": "shifts"})


def _ranked_positions(runs: pa.Table) -> pa.Table:
    chunk_ids, start, stop, *_ = _sort_runs_by_position(runs)
    start, stop = _merge_adjacent_ranges(start, stop)
    chunk_id = chunk_ids[start // _PIECE_STRIDE]
    return pa.table(
        {
            "piece": chunk_id,
            "start": start % _PIECE_STRIDE,
            "stop": stop % _PIECE_STRIDE,
        }
    )


def _sort_runs_by_position(runs: pa.Table) -> tuple[np.ndarray, ...]:
    """Return chunk ids and each run's start, stop, family and shift, with chunks a stride apart."""
    shifts = runs["shifts"].combine_chunks()
    row = shifts.value_parent_indices().to_numpy()
    shift = shifts.flatten().to_numpy()
    chunk_ids, chunk_index = np.unique(runs["piece"].to_numpy(), return_inverse=True)
    low, high, family = (
        runs[name].to_numpy()[row] for name in ("low", "high", "family")
    )
    origin = chunk_index[row] * _PIECE_STRIDE - shift
    order = np.argsort(origin + low)
    return chunk_ids, *(
        column[order] for column in (origin + low, origin + high, family, shift)
    )


def _merge_adjacent_ranges(
    start: np.ndarray, stop: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge consecutive ranges that are adjacent and have equal values in all ``keys``."""
    is_first = np.ones(len(start), bool)
    is_first[1:] = np.any([start[1:] - stop[:-1], *map(np.diff, keys)], axis=0)
    return (
        start[is_first],
        stop[np.roll(is_first, -1)],
        *(key[is_first] for key in keys),
    )


def _rerank(pairs: DataFrame) -> DataFrame:
    """Assign the same new rank to equal rank pairs, and drop pairs that occur only once.

    Pairs with the same two families and the same gap between their offsets form a new family. Run
    endpoints are aggregated per offset before sorting, so a family of any size reduces to at most
    one row per byte of a chunk.
    """
    family_keys = ["first", "second", "gap"]
    endpoints = pairs.select(
        "*", posexplode(array("low", "high")).alias("side", "offset")
    )
    deltas = endpoints.groupBy(*family_keys, "offset").agg(
        F.sum((1 - 2 * col("side")) * size("shifts")).alias("change"),
        F.min("run").alias("run"),
    )
    coverage = F.sum("change").over(Window.partitionBy(family_keys).orderBy("offset"))
    transitions = deltas.withColumn(
        "turns", (coverage > 1) != (coverage - col("change") > 1)
    )
    families = transitions.groupBy(family_keys).agg(
        F.min("run").alias("family"),
        sort_array(collect_list(when(col("turns"), col("offset")))).alias("bounds"),
    )
    with_family = lookup(pairs, families.filter(size("bounds") > 0), family_keys)
    intervals = with_family.withColumn(
        "at", explode(sequence(lit(0), size("bounds") - 2, lit(2)))
    )
    low, high = (col("bounds")[col("at") + side] for side in (0, 1))
    clipped = intervals.withColumns(
        {"low": greatest("low", low), "high": least("high", high)}
    )
    return clipped.filter("low < high").select(
        "piece", "family", "low", "high", "shifts"
    )


def _compute_initial_ranks(
    segments: DataFrame, length: int, cell_positions: int
) -> DataFrame:
    """Rank the ``length``-byte substring at each position by its first occurrence.

    Substrings are partitioned into cells by minimizer, so equal ones are co-located. Each cell is
    ranked in memory, unless skew from a frequent phrase pushes its size above ``cell_positions``.
    """
    cell_sizes = segments.groupBy("cell").agg(F.sum("positions").alias("load"))
    skewed_cells = materialize_stage(
        cell_sizes.filter(col("load") > cell_positions).select("cell")
    )
    regular_cells = spread(
        segments.join(skewed_cells, "cell", "left_anti"), "cell"
    ).groupBy("cell")
    runs = regular_cells.applyInArrow(
        lambda cell: _rank_cell(cell, length), _RUNS_SCHEMA
    )
    if skewed_cells.isEmpty():
        return runs
    return runs.unionByName(
        _rank_skewed_cells(segments.join(skewed_cells, "cell", "left_semi"), length)
    )


def _split_by_minimizer(chunks: DataFrame, length: int, n_cells: int) -> DataFrame:
    """Split chunks into segments of consecutive ``positions`` that hash to the same ``cell``."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "content", 1 << 20):
            data, offsets = to_byte_buffer(batch["content"])
            texts = batch["content"].to_pylist()
            row, start, stop, minimizer = find_minimizer_runs(
                texts, length, -(-length // 3)
            )
            sizes = stop - start + length - 1
            content = data[ranges(offsets[row] + start, sizes)]
            segments = {
                "cell": minimizer % n_cells,
                "piece": batch["piece"].take(row),
                "start": start,
                "positions": stop - start,
                "content": from_byte_buffer(content, np.r_[0, sizes.cumsum()]).cast(
                    pa.binary()
                ),
            }
            yield pa.record_batch(segments)

    schema = "cell long, piece long, start long, positions long, content binary"
    return spread(chunks.select("piece", "content"), "piece").mapInArrow(
        segment_batches, schema
    )


def _rank_cell(cell: pa.Table, length: int) -> pa.Table:
    cell = cell.sort_by([("piece", "ascending"), ("start", "ascending")])
    data, offsets = to_byte_buffer(cell["content"].combine_chunks())
    counts = cell["positions"].to_numpy()
    chunk_id = np.repeat(cell["piece"].to_numpy(), counts)
    position = ranges(cell["start"].to_numpy(), counts)
    substrings = sliding_window_view(data, length)[ranges(offsets[:-1], counts)]
    column = pa.Array.from_buffers(
        pa.binary(length), len(substrings), [None, pa.py_buffer(substrings)]
    )
    codes = column.dictionary_encode().indices.to_numpy()
    first_index_by_code = np.full(codes.max() + 1, len(codes))
    np.minimum.at(first_index_by_code, codes, np.arange(len(codes)))

    repeat_index = np.flatnonzero(np.bincount(codes)[codes] > 1)
    repeat_pos = position[repeat_index]
    first_index = first_index_by_code[codes[repeat_index]]
    start, stop, chunk_id, family, shift = _merge_adjacent_ranges(
        repeat_pos,
        repeat_pos + 1,
        chunk_id[repeat_index],
        chunk_id[first_index],
        position[first_index] - repeat_pos,
    )
    shifts = pa.ListArray.from_arrays(np.arange(len(shift) + 1, dtype=np.int32), shift)
    columns = [chunk_id, family, start + shift, stop + shift, shifts]
    return pa.table(columns, ["piece", "family", "low", "high", "shifts"])


def _rank_skewed_cells(segments: DataFrame, length: int) -> DataFrame:
    """Compute the same ranks as :func:`_rank_cell` with aggregations and joins that handle skew."""
    distinct_segments = segments.groupBy("content", "positions").agg(
        F.min(struct("piece", "start")).alias("earliest"), count("*").alias("copies")
    )
    offset = col("at")
    substrings = materialize_stage(distinct_segments).withColumn(
        "at", explode(sequence(lit(0), col("positions") - 1))
    )
    substrings = substrings.withColumn(
        "string", substring("content", (offset + 1).cast("int"), lit(length))
    )
    location = struct("earliest.piece", (col("earliest.start") + offset).alias("place"))
    ranks = substrings.groupBy("string").agg(
        F.min(location).alias("rank"), F.sum("copies").alias("total")
    )
    ranked = lookup(substrings, ranks.filter("total > 1"), ["string"]).select(
        "content",
        offset.alias("start"),
        (offset + 1).alias("stop"),
        col("rank.piece").alias("family"),
        (col("rank.place") - offset).alias("shift"),
    )
    segment_runs = merge_ranges(ranked, "content", "family", "shift")
    replicated_runs = segment_runs.withColumn(
        "salt", explode(lit(list(range(_NUM_SALTS))))
    )
    salted = segments.withColumn(
        "salt", pmod(F.hash("piece", "start"), lit(_NUM_SALTS))
    )
    joined = lookup(
        salted.withColumnRenamed("start", "base"), replicated_runs, ["content", "salt"]
    )
    return joined.select(
        "piece",
        "family",
        (col("start") + col("shift")).alias("low"),
        (col("stop") + col("shift")).alias("high"),
        array(col("shift") - col("base")).alias("shifts"),
    )
