"""Points-in-boxes range join on a cell index whose level follows each box.

A plain theta join (``w < lon < e and s < lat < n``) plans as a nested loop over points x
boxes. Here the plane is cut into square cells at several levels, each four times as wide
as the one below. A box is filed at the lowest level whose cells are at least as wide as the
box, so it touches at most two cells each way, however large or small it is. A point is
looked up once per level that has boxes, in the one cell it lies in. The join is then an
equi-join on (level, cell) followed by the exact containment test, and each pair of point and
box comes out once.

Spark broadcasts the boxes' cells where it measures them small. Otherwise both sides are
shuffled, and adaptive execution splits the points of a crowded cell over several tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTHS = 4.0                  # each level's cells are this many times as wide as the one below
LOWEST, WHOLE_PLANE = -10, 6  # cell widths in degrees are powers of WIDTHS; the last level is a single cell
BOX_EDGES = ["east_longitude", "west_longitude", "north_latitude", "south_latitude"]


def _cell(degrees: str, level: Column) -> Column:
    return F.when(level == WHOLE_PLANE, 0).otherwise(F.floor(F.col(degrees) / F.pow(F.lit(WIDTHS), level)))


def box_cells(boxes: DataFrame, box_key: str = "xq_code") -> DataFrame:
    """(level, cell_x, cell_y, box_key, edges): the boxes that can hold a point, filed in their cells."""
    width, height = F.col("east_longitude") - F.col("west_longitude"), F.col("north_latitude") - F.col("south_latitude")
    proper = (width > 0) & (height > 0) & ~F.isnan(width) & ~F.isnan(height)
    fitting = F.ceil(F.log(WIDTHS, F.greatest(width, height)))
    level = F.least(F.greatest(fitting, F.lit(LOWEST)), F.lit(WHOLE_PLANE)).cast("int")
    filed = boxes.filter(proper).select(box_key, *BOX_EDGES, level.alias("level"))
    spans = {axis: F.sequence(_cell(low, F.col("level")), _cell(high, F.col("level")))
             for axis, low, high in (("cell_x", "west_longitude", "east_longitude"), ("cell_y", "south_latitude", "north_latitude"))}
    return (filed.withColumn("cell_x", F.explode(spans["cell_x"])).withColumn("cell_y", F.explode(spans["cell_y"]))
            .select("level", "cell_x", "cell_y", box_key, *[F.col(e).alias(f"_{e}") for e in BOX_EDGES]))


def points_in_boxes(points: DataFrame, boxes: DataFrame, box_key: str = "xq_code") -> DataFrame:
    """Pairs (box_key, point columns) with the point strictly inside the box.

    ``points`` needs ``latitude`` and ``longitude`` and must not carry a column named ``box_key``;
    ``boxes`` needs ``box_key`` and the four edges. Boxes without a positive extent or with an
    unknown edge hold no point, and points without a coordinate lie in no box.
    """
    cells = box_cells(boxes, box_key)
    levels = sorted(r["level"] for r in cells.select("level").distinct().collect())  # 17 at most
    if not levels:
        return cells.select(box_key).join(points, F.lit(False))
    looked_up = points.withColumn("level", F.explode(F.array(*map(F.lit, levels)))).withColumns(
        {"cell_x": _cell("longitude", F.col("level")), "cell_y": _cell("latitude", F.col("level"))})
    inside = ((F.col("_west_longitude") < F.col("longitude")) & (F.col("longitude") < F.col("_east_longitude"))
              & (F.col("_south_latitude") < F.col("latitude")) & (F.col("latitude") < F.col("_north_latitude")))
    return looked_up.join(cells, ["level", "cell_x", "cell_y"]).filter(inside).select(box_key, *points.columns)
