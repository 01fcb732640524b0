"""Where crimes concentrate on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.counts import crime_source

# A mile in the map's feet.
SIDE = 5280


def crime_hotspots(crimes: DataFrame, side: int = SIDE) -> DataFrame:
    """``cell_x, cell_y, n, n_around``: crimes per map square, and in it and the eight squares around it.

    A square is ``side`` wide; its number is the coordinate divided by ``side``,
    rounded down.  Only surveyed coordinates count.  Rows are counted per square
    first; each square then adds its count to its neighbours, so no squares are
    joined and a busy one costs no more than any other.
    """
    if side < 1:
        raise ValueError("a square is at least 1 wide")
    surveyed = crimes.where(crime_source(F.col("coord_x"), F.col("coord_y")) == "surveyed")
    squares = surveyed.groupBy(*(F.floor(F.col(axis) / side).alias(cell) for axis, cell in
                                 (("coord_x", "cell_x"), ("coord_y", "cell_y")))).agg(F.count("*").alias("n"))
    steps = F.array(*(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)))
    spread = squares.select("*", F.inline(steps))
    here = (F.col("x") == 0) & (F.col("y") == 0)
    return (spread.groupBy((F.col("cell_x") + F.col("x")).alias("cell_x"), (F.col("cell_y") + F.col("y")).alias("cell_y"))
            .agg(F.sum(F.when(here, F.col("n"))).alias("n"), F.sum("n").alias("n_around")).where("n > 0")
            .select(F.col("cell_x").cast("int"), F.col("cell_y").cast("int"), "n", "n_around"))


CRIME_HOTSPOTS_SQL = """
WITH squares AS (
  SELECT floor(coord_x / 5280.0)::INTEGER AS cell_x, floor(coord_y / 5280.0)::INTEGER AS cell_y, count(*) AS n
  FROM crime
  WHERE coord_x IS NOT NULL AND coord_y IS NOT NULL
    AND (coord_x, coord_y) NOT IN ((980061, 200006), (123, 456))
  GROUP BY ALL)
SELECT a.cell_x, a.cell_y, any_value(a.n) AS n, sum(b.n)::BIGINT AS n_around
FROM squares a JOIN squares b ON abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
GROUP BY a.cell_x, a.cell_y
"""
