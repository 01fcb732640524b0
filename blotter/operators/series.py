"""Series of crimes: the same kind of crime again and again, close together in place and time."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.components import connected_components
from blotter.operators.counts import crime_source, dated
from blotter.operators.dimensions import broadcast_small

# A few blocks in the map's feet, and a week.
DISTANCE = 500
DAYS = 7

# Cells along a side of a tile, and its periods.
TILE = 32
PERIODS = 16

# Places that are linked at a time, if no tile has more, and pairs of them that are compared at a time.
ROWS = 200_000
PAIRS = 1 << 20


def crime_series(crimes: DataFrame, descriptions: DataFrame, work_path: str, distance: int = DISTANCE,
                 days: int = DAYS) -> DataFrame:
    """Labels, number of crimes, period and bounding box of every series.

    Two crimes with equal labels are linked if they lie at most ``distance``
    apart and happened at most ``days`` apart; a series is all that chains of
    links connect.  Crimes without a day, a known description or surveyed
    coordinates take no part.

    Crimes fall into cells so small that all crimes in one are linked, and cells
    into tiles.  A task links the cells of one tile after another, so links
    never leave it; tiles are then joined by the cells that they share.
    """
    if distance < 0 or days < 0:
        raise ValueError("distance and days are 0 or more")
    labels = ("description", "desc_specificity")
    kinds = descriptions.groupBy(*labels).agg(F.min("id").alias("kind"), F.collect_set("id").alias("ids"))
    kind_of = broadcast_small(kinds.select("kind", F.explode("ids").alias("crime_description_id")))

    # The diagonal of a cell is no longer than ``distance``.
    side = math.isqrt(distance * distance // 2) + 1
    surveyed = dated(crimes.where(crime_source(F.col("coord_x"), F.col("coord_y")) == "surveyed"))
    places = (surveyed.join(kind_of, "crime_description_id")
              .groupBy("kind", F.floor(F.unix_date("day") / (days + 1)).alias("t"), F.floor(F.col("coord_x") / side).alias("x"),
                       F.floor(F.col("coord_y") / side).alias("y"), "coord_x", "coord_y")
              .agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("first"), F.max("day").alias("last")))
    path = f"{work_path}/parts"
    parts_in_tiles(places, distance, days, side).write.parquet(path)
    parts = crimes.sparkSession.read.parquet(path)

    roots = connected_components(parts.where("node != root").select("node", "root"), f"{work_path}/components")
    series = (parts.drop("node").withColumnRenamed("root", "part").join(roots, F.col("part") == F.col("node"), "left")
              .groupBy(F.coalesce("root", "part").alias("root"))
              .agg(F.sum("n").alias("n_crimes"), F.min("first").alias("first_date"), F.max("last").alias("last_date"),
                   *(f(f"{name}_{axis}").alias(f"{name}_{axis}")
                     for axis in "xy" for name, f in (("min", F.min), ("max", F.max)))))
    return (series.where("n_crimes > 1").withColumn("kind", F.col("root.kind"))
            .join(broadcast_small(kinds.drop("ids")), "kind").drop("kind", "root")
            .select(*labels, "n_crimes", "first_date", "last_date", "min_x", "max_x", "min_y", "max_y"))


def parts_in_tiles(places: DataFrame, distance: int, days: int, side: int) -> DataFrame:
    """The parts of series that lie in one tile: ``root, node, n, first, last`` and the bounding box.

    Cells that are near enough to be linked share a tile, as the first cells of
    a tile also belong to the tile before it.  A part is named after one of its
    cells, ``root``.  It has a row for itself and one for each other ``node``, a
    cell that it shares with other tiles.  Each crime is counted in one row.
    Parts that are a single crime far from other tiles are left out.
    """
    reach, later = (side - 1 + distance) // side, min(days, 1)
    for axis, size, shared in (("t", PERIODS, later), ("x", TILE, reach), ("y", TILE, reach)):
        places = places.withColumn(f"tile_{axis}", F.explode(F.sequence(
            F.floor((F.col(axis) - shared) / size), F.floor(F.col(axis) / size))))
    tile = ["kind", "tile_t", "tile_x", "tile_y"]

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in whole_tiles(batches, tile):
            yield from linked_parts(tiles, distance, days, reach, later).to_batches()

    cell = "struct<kind int, t long, x long, y long>"
    return places.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(
        of_batches, f"root {cell}, node {cell}, n long, first date, last date, min_x int, max_x int, min_y int, max_y int")


def whole_tiles(batches: Iterator[pa.RecordBatch], tile: list[str]) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``ROWS`` rows or one tile, each with its tiles' number as ``tile``."""
    held, n = [], 0

    def numbered() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held)
        changes = np.zeros(len(rows), bool)
        for name in tile:
            values = rows[name].to_numpy()
            changes[1:] |= values[1:] != values[:-1]
        return rows.append_column("tile", pa.array(np.cumsum(changes))), np.flatnonzero(changes)

    limit = ROWS
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= limit:
            rows, changes = numbered()
            if len(changes):
                yield rows[:changes[-1]]
                held = rows[changes[-1]:].drop_columns("tile").to_batches()
                n -= int(changes[-1])
            # A large tile is looked through again only when it has doubled.
            limit = max(ROWS, 2 * n)
    if n:
        yield numbered()[0]


def linked_parts(places: pa.Table, distance: int, days: int, reach: int, later: int) -> pa.Table:
    """The rows of ``parts_in_tiles`` for some whole tiles."""
    column = {name: places[name].to_numpy() for name in ("tile", "t", "x", "y", "tile_t", "tile_x", "tile_y")}
    t, x, y = (column[axis] - column[f"tile_{axis}"] * size for axis, size in (("t", PERIODS), ("x", TILE), ("y", TILE)))
    # Cells are numbered with a margin around each tile, so that steps do not lead into another one.
    width = TILE + 3 * reach + 1
    numbers = ((column["tile"] * (PERIODS + 2) + t) * width + x + reach) * width + y + reach
    order = np.argsort(numbers, kind="stable")
    places, t, x, y = places.take(pa.array(order)), t[order], x[order], y[order]
    cells, starts, cell_of, sizes = np.unique(numbers[order], return_index=True, return_inverse=True, return_counts=True)
    px, py = (places[name].to_numpy().astype(np.int64) for name in ("coord_x", "coord_y"))
    first, last = (places[name].cast(pa.int32()).to_numpy() for name in ("first", "last"))

    def are_linked(a: np.ndarray, b: np.ndarray, same_period: bool) -> np.ndarray:
        """For pairs of cells whether a crime of the one is linked to a crime of the other."""
        linked = np.zeros(len(a), bool)
        pair, one = members(starts[a], sizes[a])
        compared = np.cumsum(sizes[b[pair]])
        at = 0
        while at < len(pair):
            done = compared[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(compared, done + PAIRS, "right")))
            near = b[pair[at:end]]
            k, other = members(starts[near], sizes[near])
            k += at
            i = one[k]
            close = (px[i] - px[other]) ** 2 + (py[i] - py[other]) ** 2 <= distance * distance
            if not same_period:
                close &= first[other] - last[i] <= days
            linked[pair[k[close]]] = True
            at = end
        return linked

    part = np.arange(len(cells))
    steps = [(dt, dx, dy) for dt in range(later + 1) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
             if (dt, dx, dy) > (0, 0, 0)]
    for dt, dx, dy in sorted(steps, key=lambda step: sum(n * n for n in step)):
        goal = cells + (dt * width + dx) * width + dy
        b = np.minimum(np.searchsorted(cells, goal), len(cells) - 1)
        a = np.flatnonzero((cells[b] == goal) & (part != part[b]))
        b = b[a]
        linked = are_linked(a, b, dt == 0)
        part = merged(part, a[linked], b[linked])

    outside = (t >= PERIODS) | (x >= TILE) | (y >= TILE)
    shared = (outside | (t < later) | (x < reach) | (y < reach))[starts]
    # A part is named after a shared cell if it has one, so that other tiles know the name.
    by_part = np.lexsort((~shared, part))
    named, at = np.unique(part[by_part], return_index=True)
    root = by_part[at][np.searchsorted(named, part)]
    node = np.where(shared, np.arange(len(cells)), root)
    rows = pa.table({
        "root": root[cell_of], "node": node[cell_of], "n": np.where(outside, 0, places["n"].to_numpy()),
        "first": places["first"], "last": places["last"], "x": places["coord_x"], "y": places["coord_y"],
    }).group_by(["root", "node"]).aggregate([("n", "sum"), ("first", "min"), ("last", "max"), ("x", "min"), ("x", "max"),
                                             ("y", "min"), ("y", "max")])
    root, node, n = (rows[name].to_numpy() for name in ("root", "node", "n_sum"))
    rows = rows.filter(pa.array((root != node) | (n > 1) | shared[root] & (n > 0)))

    def cell(name: str) -> pa.Array:
        found = places.select(["kind", "t", "x", "y"]).take(pa.array(starts[rows[name].to_numpy()])).combine_chunks()
        return found.to_struct_array()

    return pa.table({"root": cell("root"), "node": cell("node"), "n": rows["n_sum"], "first": rows["first_min"],
                     "last": rows["last_max"], **{f"{f}_{axis}": rows[f"{axis}_{f}"] for axis in "xy" for f in ("min", "max")}})


def members(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of rows the run and the row of each member."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) + (starts - np.cumsum(sizes) + sizes)[run]


def merged(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each part after parts are linked by the members ``a`` and ``b``."""
    while (part[a] != part[b]).any():
        low, high = np.minimum(part[a], part[b]), np.maximum(part[a], part[b])
        np.minimum.at(part, high, low)
        while (part != part[part]).any():
            part = part[part]
    return part
