"""Skew-aware window operations over many ordered series.

A plain window sends every row of a key to one task, and one market or run may hold a large share
of a table. :meth:`Series.measure` therefore counts the rows per key first. A short series is not
split. A long one is split into time *blocks* that are processed in parallel, and only boundary
data is exchanged: one row of totals per block for running aggregates, and the few rows at its
edges for sliding windows. A block that is still oversized, as in a burst of trades, is subdivided
independently of the others. Results are identical to those of the plain window.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    rank,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, TimestampNTZType

from tickloom.functions.columns import named_column
from tickloom.functions.partitions import lookup
from tickloom.functions.times import epoch_micros
from tickloom.operators.folds import Fold
from tickloom.sources.scratch import materialize

MAX_ROWS_SETTING = "spark.tickloom.series.maxRows"
DEFAULT_MAX_ROWS = 100_000

# Below this limit, long series are selected by key, so short series incur no extra work. Once it
# is reached, every series is split into blocks of the maximum width.
MAX_NAMED_SERIES = 1_000

# Widths are powers of two, so that narrower blocks nest in wider ones. The widest time block is
# about 25 days in microseconds, and holds at most 36,651 one-minute candles.
MAX_TIME_BLOCK_WIDTH = 2**41
MAX_NUMERIC_BLOCK_WIDTH = 2**62

LOOKBACK_ROW_COLUMN = "_borrowed_row_no"

_NULL_POSITION = -(2**63)

# Maximum fill ratio of a subdivided block, assuming evenly spaced rows.
_BLOCK_FILL_FACTOR = 0.75

# Block sizes are estimated from a sample with about this many rows per full block.
_SAMPLES_PER_BLOCK = 32


@dataclass(frozen=True, eq=False)
class Series:
    """Partition keys (``keys``), sort order (``order``) and block layout of a table's series.

    The first order column is a timestamp or an integer and determines the block; the others break
    ties. ``long`` is a predicate matching the series that are split, or ``None`` if none is.
    Each table in ``finer`` assigns a narrower width to the previous level's oversized blocks, and
    ``finer_ties`` does so on the second order column for rows that tie on the first. ``timed``
    flags which of those two columns are timestamps. ``tasks`` is the partition count for input
    that already has a block column and is hash-partitioned by it, which avoids another shuffle.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    timed: tuple[bool, ...]
    widest: int
    max_rows: int
    long: Column | None = None
    finer: tuple[DataFrame, ...] = ()
    finer_ties: tuple[DataFrame, ...] = ()
    descending: bool = False
    tasks: int | None = None

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str], *order: str) -> "Series":
        """Detect long series and choose block widths that keep their blocks within the row limit.

        This runs one small aggregation and, if any series is long, one more pass to sample it. The
        layout only affects partitioning, never results, so pass the cheapest table with roughly
        the right rows, even if it contains duplicates.
        """
        max_rows = int(
            rows.sparkSession.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))
        )
        dtypes = (rows.schema[name].dataType for name in order[:2])
        splittable_types = [
            dtype
            for dtype in dtypes
            if isinstance(dtype, TimestampNTZType | IntegralType)
        ]
        is_timestamp = tuple(dtype == TimestampNTZType() for dtype in splittable_types)
        max_width = MAX_TIME_BLOCK_WIDTH if is_timestamp[0] else MAX_NUMERIC_BLOCK_WIDTH
        series = cls(tuple(keys), order, is_timestamp, max_width, max_rows)

        key_counts = rows.groupBy(*keys).count().withColumn("_hash", xxhash64(*keys))
        skewed_counts = key_counts.filter(col("count") > max_rows).orderBy(
            desc("count")
        )
        skewed_keys = skewed_counts.take(MAX_NAMED_SERIES)
        if not skewed_keys:
            return series

        # The key filters let a scan skip other series; the hash excludes other key combinations.
        key_filters = (
            col(key).isin(list({row[key] for row in skewed_keys})) for key in keys
        )
        hash_filter = xxhash64(*keys).isin([row["_hash"] for row in skewed_keys])
        is_skewed = reduce(operator.and_, key_filters) & hash_filter
        is_split = is_skewed if len(skewed_keys) < MAX_NAMED_SERIES else lit(True)
        is_sampled = pmod(xxhash64(*keys, *order), lit(max_rows)) < _SAMPLES_PER_BLOCK
        sample = materialize(
            rows.filter(is_split & is_sampled).select(*keys, *order).distinct()
        )
        return replace(series, long=is_split)._narrowed(sample)

    def by(self, *keys: str) -> "Series":
        """Return a copy with additional partition keys."""
        return replace(self, keys=(*self.keys, *keys))

    def ordered_by(self, *order: str) -> "Series":
        """Return a copy with a new sort order, whose first column must have the same type."""
        tie_widths = self.finer_ties if order[1:2] == self.order[1:2] else ()
        return replace(self, order=order, finer_ties=tie_widths)

    def within_blocks(self) -> "Series":
        """Treat each block as a separate series, for :meth:`blocked` rows that include history."""
        return replace(self, keys=tuple(self._partition()), long=None, tasks=None)

    def across_blocks(self) -> "Series":
        """Return the series for a table with one row per block, which never needs splitting."""
        return replace(self, order=(self.block,), long=None, tasks=None)

    def in_micros(self, column: str) -> "Series":
        """Return a copy with the same blocks, ordered by a column of epoch microseconds."""
        return replace(self.ordered_by(column), timed=(False,))

    def reversed(self) -> "Series":
        """Return a copy with the sort direction reversed."""
        return replace(self, descending=not self.descending)

    @property
    def block(self) -> str:
        """The name of the column that :meth:`blocked` adds."""
        return f"_{self.order[0]}_block"

    def blocked(self, rows: DataFrame) -> DataFrame:
        """Add each row's block start, so that later steps share one shuffle and one sort."""
        if self.block in rows.columns:
            return rows
        if self.long is None:
            return rows.withColumn(self.block, lit(0).cast("long"))
        block_start = when(self.long, self._floor(0, lit(self.widest))).otherwise(0)
        rows = rows.withColumn(self.block, block_start)
        for widths in self.finer:
            rows = self._cut_further(rows, widths, self._floor(0, col("_width")))
        if self.finer_ties:
            rows = rows.withColumn(
                self.block, _with_tiebreaker(col(self.block), lit(_NULL_POSITION))
            )
        for widths in self.finer_ties:
            block_start = _with_tiebreaker(
                col(self.block)["lead"], self._floor(1, col("_width"))
            )
            rows = self._cut_further(rows, widths, block_start)
        return rows

    def settled(self, rows: DataFrame) -> DataFrame:
        """Like :meth:`blocked`, but materialize the long series, which each later step rereads."""
        if self.long is None:
            return self.blocked(rows)
        short_rows = rows.filter(~self.long.eqNullSafe(True))
        return self.blocked(materialize(rows.filter(self.long)).unionByName(short_rows))

    def unblocked_like(self, input_df: DataFrame, result: DataFrame) -> DataFrame:
        """Drop the block column from ``result`` unless ``input_df`` already had it."""
        return result if self.block in input_df.columns else result.drop(self.block)

    def attach(
        self, rows: DataFrame, block_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join a table with about one row per block onto :meth:`blocked` rows."""
        join_keys = self._partition()
        if not self.tasks:
            return rows.join(block_df, join_keys, how)
        aliases = {name: f"_attached_{name}" for name in join_keys}
        # Spark shuffles by every equi-join key, so only the block is compared with equality.
        conditions = [
            col(key).between(col(aliases[key]), col(aliases[key])) for key in self.keys
        ]
        conditions.append(col(self.block) == col(aliases[self.block]))
        build_side = block_df.withColumnsRenamed(aliases).hint("shuffle_hash")
        return rows.join(build_side, conditions, how).drop(*aliases.values())

    def running(self, rows: DataFrame, /, **folds: Fold) -> DataFrame:
        """Add one column per fold, holding its running aggregate over the series."""
        blocked = self.blocked(rows)
        window = self._window()
        if self.long is None:
            result = blocked.withColumns(
                {name: f.running(window) for name, f in folds.items()}
            )
            return self.unblocked_like(rows, result)
        carry_folds = {f"_carried_{name}": fold for name, fold in folds.items()}
        result = blocked.join(
            self._carry_in(blocked, carry_folds), self._partition(), "left"
        )
        result = result.select(
            *map(named_column, blocked.columns), *carry_folds
        ).withColumns(
            {
                name: f.running(window, col(f"_carried_{name}"))
                for name, f in folds.items()
            }
        )
        return self.unblocked_like(rows, result.drop(*carry_folds))

    def sliding(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], dict[str, Column]],
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Add ``row_no`` and window columns that read up to ``before`` and ``after`` rows away.

        ``build_columns`` takes the ordered window and returns its expressions by column name.
        ``rows`` may also be blocks from :meth:`pack`, provided their lookback covers the window.
        """
        window = self._window()
        row_offset = coalesce(first(LOOKBACK_ROW_COLUMN).over(window) - 1, lit(0))
        result = (
            self.with_neighbours(rows, max(before, 1), after)
            .withColumns(
                {
                    "row_no": row_offset + row_number().over(window),
                    **build_columns(window),
                }
            )
            .filter(col(LOOKBACK_ROW_COLUMN).isNull())
            .drop(LOOKBACK_ROW_COLUMN)
        )
        return self.unblocked_like(rows, result)

    def pack(
        self, rows: DataFrame, value_cols: Sequence[str], lookback: Column | int = 0
    ) -> DataFrame:
        """Collect each block into a single row, for kernels that operate on arrays.

        The ``rows`` column is a sorted array of distinct structs of the order columns and
        ``value_cols``. Its first ``borrowed`` elements are lookback rows from before the block, and
        ``skipped`` counts the rows of the series before those. Both are 0 without a ``lookback``.
        The lookback may vary by series, and is ignored where a series is too short to fill it. All
        other columns must be constant within a series, and are preserved.
        """
        packed_cols = [*self.order, *value_cols]
        zero = lit(0).cast("long")
        rows = self.blocked(rows).withColumns({"borrowed": zero, "skipped": zero})
        if self.long is not None and (isinstance(lookback, Column) or lookback):
            short_rows = rows.filter(~self.long.eqNullSafe(True)).withColumn(
                self.block, zero
            )
            rows = short_rows.unionByName(
                self._overlapping(rows.filter(self.long), lit(lookback))
            )
        excluded_cols = (*self._partition(), *packed_cols)
        return rows.groupBy(*self._partition()).agg(
            *[
                first(name).alias(name)
                for name in rows.columns
                if name not in excluded_cols
            ],
            sort_array(collect_set(struct(*packed_cols)), not self.descending).alias(
                "rows"
            ),
        )

    def with_neighbours(
        self, rows: DataFrame, before: int, after: int = 0
    ) -> DataFrame:
        """Pad each block with copies of the adjacent rows, which may span several blocks.

        ``LOOKBACK_ROW_COLUMN`` holds a copy's row number in its series, and is null otherwise.
        Rows that tie in the sort order count as one. Packed blocks already contain their copies.
        """
        if "rows" in rows.columns:
            constant_cols = rows.drop("rows", "borrowed", "skipped").columns
            position = col("_place")
            row_no = when(position < col("borrowed"), col("skipped") + position + 1)
            exploded = rows.select("*", posexplode("rows").alias("_place", "_row"))
            return exploded.select(
                *constant_cols, "_row.*", row_no.alias(LOOKBACK_ROW_COLUMN)
            )
        blocked = self.blocked(rows)
        base_rows = blocked.withColumn(LOOKBACK_ROW_COLUMN, lit(None).cast("long"))
        if self.long is None or not (before or after):
            return base_rows
        row = col("_row")
        size = col("_size")
        offset = col("_offset")
        window = self._window()
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary_rows = materialize(
            blocked.filter(self.long)
            .withColumn("_repeats", row_number().over(window) > rank().over(window))
            .filter(~col("_repeats"))
            .withColumns(
                {
                    "_row": row_number().over(window),
                    "_size": count("*").over(full_window),
                }
            )
            .filter((row <= max(after, 1)) | (row > size - before))
        )
        rows_before = coalesce(F.sum(size).over(self._earlier_blocks()), lit(0))
        extents = boundary_rows.filter(row == 1).select(
            *self._partition(), size, rows_before.alias("_offset")
        )
        overlap_row_nos = transform(
            sequence(lit(1 - before), lit(after)),
            lambda step: offset + step + when(step > 0, size).otherwise(0),
        )
        source_rows = boundary_rows.join(extents.drop("_size"), self._partition())
        overlap_rows = extents.select(
            *self._partition(), explode(overlap_row_nos).alias(LOOKBACK_ROW_COLUMN)
        ).join(
            source_rows.withColumn(LOOKBACK_ROW_COLUMN, offset + row).drop(self.block),
            [*self.keys, LOOKBACK_ROW_COLUMN],
        )
        return base_rows.unionByName(overlap_rows.select(*base_rows.columns))

    def _narrowed(self, rows: DataFrame) -> "Series":
        """Recursively subdivide oversized blocks, given a sample of distinct rows."""
        limit = min(self.max_rows, _SAMPLES_PER_BLOCK)

        def estimate_width(order_index: int) -> Column:
            position = self._place(order_index).cast("decimal(20, 0)")
            target_width = (
                (F.max(position) - F.min(position)).cast("double")
                / count("*")
                * limit
                * _BLOCK_FILL_FACTOR
            )
            exponent = floor(log2(target_width))
            return when(
                target_width > 0, F.pow(2, least(greatest(exponent, lit(0)), lit(62)))
            )

        widths = array(*map(estimate_width, range(len(self.timed)))).cast("array<long>")
        blocks = self.blocked(rows).groupBy(*self._partition())
        min_position = F.min(self._floor(0, lit(1))).alias("_first")
        block_stats = blocks.agg(
            count("*").alias("_rows"), widths.alias("_widths"), min_position
        )
        oversized = materialize(block_stats.filter(col("_rows") > limit))
        lead_width, tie_width = (
            get("_widths", order_index).alias("_width") for order_index in (0, 1)
        )
        num_lead_splits, num_tie_splits = oversized.agg(
            count(lead_width), count(tie_width)
        ).first()
        if num_lead_splits and not self.finer_ties:
            lead_widths = oversized.select(*self._partition(), lead_width)
            return replace(self, finer=(*self.finer, lead_widths))._narrowed(rows)
        if num_tie_splits:
            unsplit_start = _with_tiebreaker(col("_first"), lit(_NULL_POSITION))
            block_start = col(self.block) if self.finer_ties else unsplit_start
            finer_ties = (
                *self.finer_ties,
                oversized.select(*self.keys, block_start.alias(self.block), tie_width),
            )
            # Splitting on the second column only preserves order if a block spans a single instant.
            unit_widths = oversized.select(*self._partition(), lit(1).alias("_width"))
            finer = self.finer if self.finer_ties else (*self.finer, unit_widths)
            return replace(self, finer=finer, finer_ties=finer_ties)._narrowed(rows)
        return self

    def _overlapping(self, blocked: DataFrame, lookback: Column) -> DataFrame:
        """Re-split long series by row count, and copy each block's last rows into the next.

        Blocks are at least twice their series' lookback, so the copies add at most 50% more rows.
        """
        size = col("_size")
        total = col("_total")
        row = col("_row")
        distinct_count = count_distinct(struct(*self.order)).alias("_size")
        offsets = materialize(
            blocked.groupBy(*self._partition())
            .agg(distinct_count)
            .withColumn(
                "_offset", coalesce(F.sum(size).over(self._earlier_blocks()), lit(0))
            )
            .withColumn("_total", F.sum(size).over(Window.partitionBy(*self.keys)))
        )
        overlap = when(lookback < total, lookback).otherwise(0).cast("long")
        width = greatest(lit(-(-self.max_rows // 2)), 2 * overlap)
        last_dependent_row = least(row + overlap, total - 1)
        target_blocks = sequence(floor(row / width), floor(last_dependent_row / width))
        return (
            blocked.join(offsets, self._partition())
            .withColumn("_row", col("_offset") + dense_rank().over(self._window()) - 1)
            .withColumn(self.block, explode(target_blocks))
            .withColumn("borrowed", when(col(self.block) > 0, overlap).otherwise(0))
            .withColumn("skipped", col(self.block) * width - col("borrowed"))
            .select(*blocked.columns)
        )

    def _cut_further(
        self, rows: DataFrame, widths: DataFrame, block_start: Column
    ) -> DataFrame:
        new_block = when(isnotnull("_width") & self.long, block_start).otherwise(
            col(self.block)
        )
        join_keys = [*widths.columns[:-2], self.block]
        with_widths = lookup(rows, widths.toDF(*join_keys, "_width"), join_keys, "left")
        return with_widths.withColumn(self.block, new_block).drop("_width")

    def _carry_in(self, blocked: DataFrame, folds: dict[str, Fold]) -> DataFrame:
        """For each block of a long series, aggregate the folds over all preceding blocks."""
        window = self._window()
        totals = blocked.filter(self.long).select(
            *self._partition(),
            row_number().over(window).alias("_row"),
            *[fold.total(window).alias(name) for name, fold in folds.items()],
        )
        preceding = self._earlier_blocks()
        carry_cols = [
            f.aggregate(col(name)).over(preceding).alias(name)
            for name, f in folds.items()
        ]
        return materialize(
            totals.filter(col("_row") == 1).select(*self._partition(), *carry_cols)
        )

    def _place(self, order_index: int) -> Column:
        name = self.order[order_index]
        return epoch_micros(name) if self.timed[order_index] else col(name).cast("long")

    def _floor(self, order_index: int, width: Column) -> Column:
        return coalesce(
            self._place(order_index).bitwiseAND(-width), lit(_NULL_POSITION)
        )

    def _partition(self) -> list[str]:
        return (
            [*self.keys]
            if self.long is None and not self.tasks
            else [*self.keys, self.block]
        )

    def _sorted(self, names: Sequence[str]) -> list[Column]:
        return [desc(name) if self.descending else asc(name) for name in names]

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition()).orderBy(*self._sorted(self.order))

    def _earlier_blocks(self) -> WindowSpec:
        block_window = Window.partitionBy(*self.keys).orderBy(
            *self._sorted([self.block])
        )
        return block_window.rowsBetween(Window.unboundedPreceding, -1)


def unpack(blocks: DataFrame, result_col: str) -> DataFrame:
    """Undo :meth:`Series.pack`, adding the fields of ``result_col`` (one struct per packed row)."""
    constant_cols = blocks.drop("rows", "borrowed", "skipped", result_col).columns
    without_lookback = F.slice(
        arrays_zip("rows", result_col), col("borrowed").cast("int") + 1, F.size("rows")
    )
    return blocks.select(*constant_cols, inline(without_lookback)).select(
        *constant_cols, "rows.*", f"{result_col}.*"
    )


def _with_tiebreaker(lead: Column, tiebreaker: Column) -> Column:
    return struct(lead.alias("lead"), tiebreaker.alias("tie"))
