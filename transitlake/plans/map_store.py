"""The position history laid out so that a part of the map opens without reading the rest.

Rows are sorted along a Hilbert curve, on which places close to each other on
the map mostly stay close. So a file, and each row group in it, covers a small
patch, and Parquet's minima and maxima of the coordinates let Spark skip all
patches outside a window."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.schemas import VEHICLE_POSITIONS

LEVELS = 20                     # cells of about 20 by 40 metres
STEP_LEVELS = 4
ROW_GROUP_BYTES = 16 << 20


def curve_steps(levels: int) -> tuple[list[int], list[int]]:
    """How the curve runs through a square of 2^levels cells a side, entered in each of its four turns: the number of
    each cell, and the turn in which the curve enters it. Cells come by turn, then from west to east, then northwards."""
    numbers, turns = [], []
    for entered, x, y in product(range(4), range(1 << levels), range(1 << levels)):
        number, turn = 0, entered
        for level in reversed(range(levels)):
            east, north = x >> level & 1, y >> level & 1
            if turn & 1:        # mirrored
                east, north = north, east
            if turn & 2:        # upside down
                east, north = 1 - east, 1 - north
            number = 4 * number + ((0, 1), (3, 2))[east][north]
            turn ^= 0 if north else 3 if east else 1
        numbers.append(number)
        turns.append(turn)
    return numbers, turns


def hilbert_cell(latitude: Column, longitude: Column, levels: int = LEVELS) -> Column:
    """Number of the cell that holds a coordinate along a Hilbert curve over the whole map; null without a coordinate.

    Looks up several levels at a time. Spark compiles that, unlike a function over an array of the levels."""
    side = 1 << levels

    def cell(coordinate: Column, share: Column) -> Column:
        return F.when(coordinate.isNotNull(), F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor(share * side))).cast("long"))

    x, y = cell(longitude, (longitude + 180) / 360), cell(latitude, (latitude + 90) / 180)
    number, turn, left = F.lit(0).cast("long"), F.lit(0), levels
    while left:
        step = left % STEP_LEVELS or STEP_LEVELS
        left -= step
        numbers, turns = [F.expr(f"array({', '.join(map(str, values))})") for values in curve_steps(step)]
        part = lambda v: F.shiftright(v, left).bitwiseAND((1 << step) - 1)
        # looked up with get(), as [] can fail on a missing coordinate
        at = ((turn * (1 << step) + part(x)) * (1 << step) + part(y)).cast("int")
        number, turn = number * (1 << 2 * step) + F.get(numbers, at), F.get(turns, at)
    return number


def store_for_map(positions: DataFrame, root: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write positions in the order of the curve; rows of one busy place are dealt out by their times."""
    order = ["_cell", "polled_at", "vehicle_id"]
    (positions.withColumn("_cell", hilbert_cell(F.col("latitude"), F.col("longitude"))).repartitionByRange(*order).sortWithinPartitions(*order)
     .drop("_cell").write.option("parquet.block.size", row_group_bytes).parquet(root))


def read_window(spark: SparkSession, root: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """All stored positions inside a window, its edges included."""
    return (spark.read.schema(VEHICLE_POSITIONS).parquet(root)
            .where(F.col("latitude").between(south, north) & F.col("longitude").between(west, east)))
