"""Distributed running sums per key that tolerate skew in both keys and timestamps."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    try_element_at,
    when,
)

from reelyard.operators.skew import compute_salt_hash
from reelyard.session import (
    materialize,
    compute_partition_count,
    create_small_df,
    get_rows_per_task,
)

_SAMPLE_ROWS_PER_TASK = 5_000

# If no key exceeds this fraction of a full task's rows, hash partitioning is balanced and no key needs splitting.
_SMALL_KEY_FRACTION = 0.02

# Boundary between adjacent ranges: key, timestamp string, and a tiebreaker hash for rows with that timestamp.
RangeBoundary = tuple[int, str, int]


def sample_events(events: DataFrame) -> DataFrame:
    """Materialize a sample of ``events`` from which ``add_exclusive_running_sums`` can derive ranges for any key."""
    return materialize(
        events.sample(_get_sample_fraction(events.sparkSession), seed=0).withColumn(
            "_tie", compute_salt_hash(events)
        )
    )


def add_exclusive_running_sums(
    events: DataFrame,
    key_col: str,
    time_col: str,
    sums: Mapping[str, str],
    sample_df: DataFrame | None = None,
    carry_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column for each ``name: expression`` in ``sums``, summed over the key's strictly earlier rows.

    ``key_col`` must be a non-null bigint and ``time_col`` a non-null timestamp_ntz. Sums are doubles
    and default to 0. Rows are shuffled once, with the partition count derived from the row count.
    Without hot keys, rows are hash-partitioned. Otherwise they are range-partitioned by key and time
    and summed within each range, and one offset row per boundary carries its key's sums forward.

    ``sample_df`` affects only partitioning, so calls can share one from ``sample_events``.
    The offsets need a separate scan, which must see the same rows. If ``events`` is expensive
    to compute, pass a cheaper table with the same rows and the required columns as ``carry_from``.
    """
    spark = events.sparkSession
    value_exprs = [f"zeroifnull(double({expr}))" for expr in sums.values()]
    sample_df = sample_events(events) if sample_df is None else sample_df
    key_counts = sample_df.groupBy(key_col).agg(
        (count("*") / _get_sample_fraction(spark)).alias("_rows")
    )
    row_count, max_key_rows = (
        key_counts.agg(F.sum("_rows"), F.max("_rows")).fillna(0).first()
    )
    num_partitions = compute_partition_count(spark, row_count)
    boundaries = (
        _cuts(sample_df, key_col, time_col, num_partitions)
        if max_key_rows > _SMALL_KEY_FRACTION * get_rows_per_task(spark)
        else []
    )
    if boundaries:
        ranged_df = _assign_range_ids(
            events, key_col, time_col, compute_salt_hash(events), boundaries
        )
    else:
        ranged_df = events.withColumn("_range", pmod(F.hash(key_col), num_partitions))
    offsets_df = broadcast(
        _compute_range_offsets(
            events if carry_from is None else carry_from,
            key_col,
            time_col,
            value_exprs,
            boundaries,
        )
    )
    partitioned_df = ranged_df.repartitionById(num_partitions, col("_range")).join(
        offsets_df, "_range", "left"
    )
    flagged_df = partitioned_df.selectExpr(
        *ranged_df.columns,
        f"{key_col} = _cut_key AND {time_col} = _cut_time AS _at_cut",
    )

    window_spec = f"""PARTITION BY {key_col}, _range ORDER BY {time_col}
                  RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING"""
    # Rows at a boundary's timestamp fall on both sides of it, so they are all counted through the offset.
    local_sums = [
        f"sum(IF(_at_cut, 0, {expr})) OVER ({window_spec}) AS {name}"
        for name, expr in zip(sums, value_exprs)
    ]
    # Join the offsets after the window to keep them out of its sort.
    with_offsets_df = flagged_df.selectExpr("*", *local_sums).join(
        offsets_df, "_range", "left"
    )
    offset_expr = f"(CASE WHEN _at_cut THEN _before_cut WHEN {key_col} = _cut_key THEN _up_to_cut END)"
    totals = [
        f"zeroifnull({name}) + zeroifnull({offset_expr}[{index}]) AS {name}"
        for index, name in enumerate(sums)
    ]
    return with_offsets_df.selectExpr(*events.columns, *totals)


def _get_sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLE_ROWS_PER_TASK / get_rows_per_task(spark))


def _cuts(
    sample_df: DataFrame, key_col: str, time_col: str, num_partitions: int
) -> list[RangeBoundary]:
    """Return the sorted boundaries that split the sample into evenly sized ranges."""
    ranged_df = sample_df.repartitionByRange(
        num_partitions, key_col, time_col, "_tie"
    ).withColumn("_range", spark_partition_id())
    bounds_df = ranged_df.groupBy("_range").agg(
        F.min(struct(key_col, time_col, "_tie")).alias("_first")
    )
    lower_bounds = (
        bounds_df.select("_range", "_first.*")
        .withColumn(time_col, col(time_col).cast("string"))
        .collect()
    )
    return [row[1:] for row in sorted(lower_bounds)[1:]]


def _assign_range_ids(
    df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreaker: Column,
    boundaries: list[RangeBoundary],
) -> DataFrame:
    """Add ``_range``, the number of boundaries at or before each row, using binary search."""
    boundaries_df = create_small_df(
        df.sparkSession,
        [(boundaries,)],
        "cuts array<struct<key bigint, time string, tie int>>",
    )
    boundary_array = boundaries_df.select(
        col("cuts").cast("array<struct<key bigint, time timestamp_ntz, tie int>>")
    ).scalar()
    sort_key = struct(
        col(key_col).alias("key"), col(time_col).alias("time"), tiebreaker.alias("tie")
    )
    df = df.withColumns({"_position": sort_key, "_range": lit(0)})
    range_id = col("_range")
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_id = range_id + 2**power
        at_or_after_boundary = try_element_at(boundary_array, candidate_id) <= col(
            "_position"
        )
        df = df.withColumn(
            "_range", when(at_or_after_boundary, candidate_id).otherwise(range_id)
        )
    return df.drop("_position")


def _compute_range_offsets(
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_exprs: list[str],
    boundaries: list[RangeBoundary],
) -> DataFrame:
    """Return each range's lower boundary key and time, with that key's exclusive and inclusive sums at that time."""
    zeros = np.zeros(len(value_exprs))
    boundary_sums = (
        _collect_boundary_sums(events, key_col, time_col, value_exprs, boundaries)
        if boundaries
        else {}
    )
    offsets = []
    last_boundary = (None, None)
    exclusive_sums = zeros
    inclusive_sums = zeros
    for index, (boundary_key, boundary_time, _) in enumerate(boundaries):
        exclusive_delta, inclusive_delta = boundary_sums.get(index, (zeros, zeros))
        if boundary_key != last_boundary[0]:
            exclusive_sums = inclusive_sums = zeros
        elif boundary_time != last_boundary[1]:
            exclusive_sums = inclusive_sums
        last_boundary = (boundary_key, boundary_time)
        exclusive_sums = exclusive_sums + exclusive_delta
        inclusive_sums = inclusive_sums + inclusive_delta
        offsets.append(
            (
                index + 1,
                *last_boundary,
                exclusive_sums.tolist(),
                inclusive_sums.tolist(),
            )
        )
    schema = "_range int, _cut_key bigint, _cut_time string, _before_cut array<double>, _up_to_cut array<double>"
    return _create_boundary_df(events.sparkSession, offsets, schema)


def _collect_boundary_sums(
    events: DataFrame,
    key_col: str,
    time_col: str,
    value_exprs: list[str],
    boundaries: list[RangeBoundary],
) -> dict[int, list]:
    """Map each boundary index to its key's sums since the previous boundary, excluding and including its timestamp."""
    boundary_rows = [
        (index, boundary_key, boundary_time)
        for index, (boundary_key, boundary_time, _) in enumerate(boundaries)
    ]
    upper_bounds_df = _create_boundary_df(
        events.sparkSession,
        boundary_rows,
        f"_range int, {key_col} bigint, _cut_time string",
    )
    boundary_key_events = events.filter(
        col(key_col).isin({boundary_key for boundary_key, _, _ in boundaries})
    )
    # A null tiebreaker sorts first, so all rows with the same timestamp count towards its first boundary.
    sums_df = (
        _assign_range_ids(
            boundary_key_events, key_col, time_col, lit(None).cast("int"), boundaries
        )
        .join(broadcast(upper_bounds_df), ["_range", key_col])
        .groupBy("_range")
        .agg(
            array(
                *(
                    F.expr(f"sum(IF({time_col} < _cut_time, {expr}, 0))")
                    for expr in value_exprs
                )
            ),
            array(*(F.expr(f"sum({expr})") for expr in value_exprs)),
        )
    )
    return {index: sums for index, *sums in sums_df.collect()}


def _create_boundary_df(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    return create_small_df(spark, rows, schema).withColumn(
        "_cut_time", col("_cut_time").cast("timestamp_ntz")
    )
