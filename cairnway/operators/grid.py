"""Global spatial grid that turns proximity joins into equi-joins.

Latitude bands are divided into roughly square cells, so bands closer to the poles have fewer
cells. Circles may cross the antimeridian or cover a pole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.geo import METRES_PER_DEGREE, Position
from cairnway.functions.values import Value, to_column

# Name of the cell id column used by the spatial operators.
CELL = "_cell"

# Added to every radius so that floating-point error cannot exclude a boundary cell.
MARGIN_M = 0.01


def grid_cell_id(position: Position, cell_size_m: Value) -> Column:
    """Return the id of the grid cell containing ``position`` for the given cell size."""
    cell_size = to_column(cell_size_m).cast("double")
    band = _band(to_column(position.lat), cell_size)
    lon_fraction = F.pmod(to_column(position.lon) + 180.0, F.lit(360.0)) / 360.0
    return F.xxhash64(
        cell_size, band, F.floor(lon_fraction * _cells_in_band(band, cell_size))
    )


def with_covering_cells(
    df: DataFrame,
    output_col: str,
    centre: Position,
    radius_m: Value,
    cell_size_m: Value,
) -> DataFrame:
    """Explode to one row per cell each circle may intersect, with the cell id in ``output_col``."""
    lat = to_column(centre.lat)
    lon = to_column(centre.lon)
    cell_size = to_column(cell_size_m).cast("double")
    radius_deg = radius_to_latitude_degrees(radius_m)
    sine = F.try_divide(F.sin(F.radians(radius_deg)), F.cos(F.radians(lat)))
    half_width = F.when(
        F.abs(lat) + radius_deg < 90.0, F.degrees(F.asin(F.least(sine, F.lit(1.0))))
    )
    south = _band(F.greatest(lat - radius_deg, F.lit(-90.0)), cell_size)
    north = _band(F.least(lat + radius_deg, F.lit(90.0)), cell_size)
    bands = df.select(
        "*",
        half_width.otherwise(180.0).alias("_half_width"),
        F.explode(F.sequence(south, north)).alias("_band"),
    ).withColumn("_cells", _cells_in_band(F.col("_band"), cell_size))

    num_cells = F.col("_cells")
    west = _index(lon - F.col("_half_width"), num_cells)
    east = F.least(_index(lon + F.col("_half_width"), num_cells), west + num_cells - 1)
    return bands.withColumn("_index", F.explode(F.sequence(west, east))).select(
        *df.columns,
        F.xxhash64(cell_size, "_band", F.pmod("_index", num_cells)).alias(output_col),
    )


def radius_to_latitude_degrees(radius_m: Value) -> Column:
    """Return an upper bound on the radius in degrees of latitude."""
    return F.least((to_column(radius_m) + MARGIN_M) / METRES_PER_DEGREE, F.lit(180.0))


def _band(lat: Column, cell_size: Column) -> Column:
    return F.floor((lat + 90.0) * METRES_PER_DEGREE / cell_size)


def _cells_in_band(band: Column, cell_size: Column) -> Column:
    degrees_from_south_pole = F.least(
        (band + 0.5) * cell_size / METRES_PER_DEGREE, F.lit(180.0)
    )
    circumference_m = F.sin(F.radians(degrees_from_south_pole)) * (
        360.0 * METRES_PER_DEGREE
    )
    return F.greatest(F.floor(circumference_m / cell_size), F.lit(1))


def _index(lon: Column, num_cells: Column) -> Column:
    return F.floor((lon + 180.0) / 360.0 * num_cells)
