"""Exact planar nearest-neighbour search without a cross join of query points and sites.

Query points are bucketed into small grid cells. For each occupied cell, grids of doubling width give
an upper bound on the distance to the nearest site, and then the candidate sites within that bound.
Points are joined to their cell's candidates, so the large table takes a single pass and is never sorted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.functions.numbers import is_finite
from chartloom.functions.sql import cols, case_when, literal, record
from chartloom.operators.joins import lookup_join

_HAS_COORDINATES = f"{is_finite('lat')} AND {is_finite('lon')}"
_CELL_KEYS = ["pool", "cell_y", "cell_x"]
_BLOCK_KEYS = ["pool", "width", "block_y", "block_x"]

# Keeps floating-point error from excluding a site that lies exactly on a boundary.
_EPSILON = 1e-9


def distance(site: str) -> str:
    """Return SQL for the Euclidean distance from the row's lat and lon to those of a site struct."""
    return f"sqrt((lat - {site}.lat) * (lat - {site}.lat) + (lon - {site}.lon) * (lon - {site}.lon))"


def enclosing_radius(length: str, radii: Sequence[float]) -> str:
    """Return SQL for the smallest radius that is at least `length`, or null if none is. `radii` must be ascending."""
    return case_when(
        (f"{length} <= {literal(radius)}", literal(radius)) for radius in radii
    )


def with_nearby_sites(
    points: DataFrame, sites: DataFrame, radii: Sequence[float], whole_ring: bool
) -> DataFrame:
    """Add `nearby`, a short array of candidate site structs that includes each point's nearest site.

    Both inputs need `lat`, `lon` and `pool`. Points search only sites in the same pool, up to the last of
    `radii`, which double at each step. With `whole_ring`, the array includes all sites within the smallest
    radius that contains any. It may also include farther sites, and is null if there are no candidates.
    """
    cell_width = literal(radii[0])
    indexed_points = points.select(
        "*",
        *cols(
            cell_y=f"IF({_HAS_COORDINATES}, floor(lat / {cell_width}), NULL)",
            cell_x=f"IF({_HAS_COORDINATES}, floor(lon / {cell_width}), NULL)",
        ),
    )
    cell_centres = (
        indexed_points.where("cell_y IS NOT NULL")
        .select(_CELL_KEYS)
        .distinct()
        .selectExpr(
            "*",
            f"(cell_y + 0.5D) * {cell_width} AS lat",
            f"(cell_x + 0.5D) * {cell_width} AS lon",
        )
    )
    return lookup_join(
        indexed_points,
        _find_candidate_sites(cell_centres, sites, radii, whole_ring),
        _CELL_KEYS,
    ).drop("cell_y", "cell_x")


def _find_candidate_sites(
    cell_centres: DataFrame, sites: DataFrame, radii: Sequence[float], whole_ring: bool
) -> DataFrame:
    """Return, for each cell, the sites that could match some point in it.

    Uses one grid per radius. All sites within that radius of a point lie in the surrounding 3x3 blocks.
    """
    explode_widths = f"explode({literal(list(radii))}) AS width"
    site_fields = ", ".join(column for column in sites.columns if column != "pool")
    indexed_sites = _with_grid_block(
        sites.where(_HAS_COORDINATES).selectExpr("*", explode_widths)
    ).selectExpr(*_BLOCK_KEYS, f"struct({site_fields}) AS site")
    half_diagonal = literal(radii[0] * 0.5**0.5 + _EPSILON)

    def search_radius_sql(centre_distance: str, round_up: bool = whole_ring) -> str:
        """Return SQL for a search radius valid for any point in the cell, given its centre's distance to a site."""
        upper_bound = (
            f"least({centre_distance} + {half_diagonal}, {literal(radii[-1])})"
        )
        return enclosing_radius(upper_bound, radii) if round_up else upper_bound

    representative_coords = {
        axis: f"min_by(site.{axis}, xxhash64(site.lat, site.lon))"
        for axis in ("lat", "lon")
    }
    representative_sites = _explode_neighbour_blocks(
        indexed_sites.groupBy(_BLOCK_KEYS).agg(
            *cols(site=record(**representative_coords))
        )
    )
    bounded_cells = (
        _with_grid_block(cell_centres.selectExpr("*", explode_widths))
        .join(representative_sites, _BLOCK_KEYS)
        .groupBy(*_CELL_KEYS, "lat", "lon")
        .agg(*cols(to_landmark=f"min({distance('site')})"))
        .selectExpr("*", f"{search_radius_sql('to_landmark', round_up=True)} AS width")
    )
    return (
        _explode_neighbour_blocks(_with_grid_block(bounded_cells))
        .join(indexed_sites, _BLOCK_KEYS)
        .selectExpr("*", f"{distance('site')} AS to_site")
        .where(f"to_site - {half_diagonal} <= {search_radius_sql('to_landmark')}")
        .selectExpr(
            "*",
            f"min(to_site) OVER (PARTITION BY {', '.join(_CELL_KEYS)}) AS to_nearest",
        )
        .where(f"to_site - {half_diagonal} <= {search_radius_sql('to_nearest')}")
        .groupBy(_CELL_KEYS)
        .agg(*cols(nearby="collect_list(site)"))
    )


def _with_grid_block(points: DataFrame) -> DataFrame:
    return points.selectExpr(
        "*",
        "double(floor(lat / width)) AS block_y",
        "double(floor(lon / width)) AS block_x",
    )


def _explode_neighbour_blocks(df: DataFrame) -> DataFrame:
    """Replicate each row to its own block and the eight neighbouring blocks."""
    offsets = ", ".join(
        f"struct({dy} AS dy, {dx} AS dx)" for dy in (-1, 0, 1) for dx in (-1, 0, 1)
    )
    return df.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        "* EXCEPT (block_y, block_x, dy, dx)",
        "block_y + dy AS block_y",
        "block_x + dx AS block_x",
    )
