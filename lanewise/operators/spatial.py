"""Grid-based proximity joins and clustering for points with ``latitude`` and ``longitude`` columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanewise.functions.expressions import named
from lanewise.functions.geo import (
    METRES_PER_DEGREE,
    BoundingBox,
    haversine_metres,
    distance_metres,
)
from lanewise.operators.graph import connected_components
from lanewise.operators.lineage import checkpoint, materialize_iteration

# Safety factor for the error of approximating the sphere with a planar grid.
_MARGIN = 1.01
# Box pairs that need more point comparisons than this are subdivided instead.
MAX_COMPARISONS = 4_096


def _with_grid_cell(
    points: DataFrame, bbox: BoundingBox, cell_size_m: float, lon_degree_m: float
) -> DataFrame:
    """Add the grid coordinates ``x`` and ``y``, in cell units, and the ``cell`` ID."""
    return points.selectExpr(
        "*",
        f"(longitude - ({bbox.west})) * {lon_degree_m / cell_size_m!r}D AS x",
        f"(latitude - ({bbox.south})) * {METRES_PER_DEGREE / cell_size_m!r}D AS y",
    ).selectExpr("*", "shiftleft(floor(x), 32) + floor(y) AS cell")


def _forward_neighbour_cells(max_dx: int, max_dy: int) -> str:
    """Build a SQL array of the neighbours of ``cell`` with higher IDs, so each cell pair occurs once."""
    offsets = (
        (x << 32) + y for x in range(max_dx + 1) for y in range(-max_dy, max_dy + 1)
    )
    return (
        f"array({', '.join(f'cell + {offset}L' for offset in offsets if offset > 0)})"
    )


def with_search_cells(
    points: DataFrame,
    radius_m: float,
    bbox: BoundingBox,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the ``cell`` and ``cells_ahead`` columns required by ``nearby_pairs``.

    ``cells_ahead`` lists the adjacent cells with higher IDs that contain a point with the same
    ``group_cols`` values.
    """
    gridded_points = _with_grid_cell(
        points, bbox, radius_m * _MARGIN, bbox.shortest_degree_m
    ).drop("x", "y")
    occupied_cells = gridded_points.select(*group_cols, "cell").distinct()
    neighbour_cells = (
        occupied_cells.selectExpr(
            "*", f"explode({_forward_neighbour_cells(1, 1)}) AS other"
        )
        .join(
            occupied_cells.withColumnRenamed("cell", "other"),
            [*group_cols, "other"],
            "left_semi",
        )
        .groupBy(*group_cols, "cell")
        .agg(*named(cells_ahead="collect_list(other)"))
    )
    return gridded_points.join(neighbour_cells, [*group_cols, "cell"], "left")


def nearby_pairs(
    df: DataFrame, id_col: str, radius_m: float, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return all row pairs that match on ``group_cols`` and are within ``radius_m`` of each other.

    ``df`` must have the columns added by ``with_search_cells``. Each pair is returned as structs ``a``
    and ``b``, ordered by ``id_col``, with ``distance_m``. Pairs are generated after the shuffle.
    """
    probe_df = df.selectExpr(
        *group_cols,
        "struct(*) AS p",
        "explode(concat(array(cell), coalesce(cells_ahead, array()))) AS target",
    )
    return (
        probe_df.join(
            df.selectExpr(*group_cols, "struct(*) AS q", "cell AS target"),
            [*group_cols, "target"],
        )
        .filter(f"p.cell <> q.cell OR p.{id_col} < q.{id_col}")
        .selectExpr(
            f"IF(p.{id_col} < q.{id_col}, p, q) AS a",
            f"IF(p.{id_col} < q.{id_col}, q, p) AS b",
            f"{distance_metres('p', 'q')} AS distance_m",
        )
        .filter(f"distance_m <= {radius_m}")
    )


def cluster_points(points: DataFrame, radius_m: float, bbox: BoundingBox) -> DataFrame:
    """Add ``place``, a cluster ID shared by points connected through hops of at most ``radius_m``.

    Cells are sized so that all points in a cell are connected. Two cells then need only one
    pair within the radius to be linked, which avoids generating all pairs in dense areas.
    """
    cell_size_m = radius_m / math.sqrt(2) / _MARGIN
    gridded_points = checkpoint(
        _with_grid_cell(points, bbox, cell_size_m, bbox.longest_degree_m)
    )
    max_dy = radius_m * _MARGIN / cell_size_m
    max_dx = max_dy * bbox.longest_degree_m / bbox.shortest_degree_m
    edges = _linked_cells(
        gridded_points,
        radius_m,
        _forward_neighbour_cells(math.ceil(max_dx), math.ceil(max_dy)),
    )
    components = connected_components(edges).toDF("cell", "component")
    return gridded_points.join(components, "cell", "left").selectExpr(
        *points.columns, "coalesce(component, cell) AS place"
    )


def _linked_cells(
    gridded_points: DataFrame, radius_m: float, neighbours_expr: str
) -> DataFrame:
    """Return edges ``(a, b)`` between cells that have a pair of points within the radius.

    Two bounding boxes are linked if their sample points are within the radius, and pruned if their
    bounds are not. Otherwise small boxes are compared point by point and large ones are split 4x4.
    """
    unique_points = _distinct_points(gridded_points, depth=0)
    boxes = _bounding_boxes(unique_points)
    pairs = boxes.selectExpr("box AS a", f"explode({neighbours_expr}) AS cell").join(
        boxes.selectExpr("box AS b", "cell"), "cell"
    )
    edges = gridded_points.selectExpr("cell AS a", "cell AS b").limit(0)
    depth = 0
    while True:
        pairs, metrics = materialize_iteration(
            _classify_box_pairs(pairs, radius_m), n_large="count_if(verdict = 'split')"
        )
        new_edges = pairs.filter("verdict = 'linked'").selectExpr(
            "a.cell AS a", "b.cell AS b"
        )
        edges = edges.union(new_edges).union(
            _link_cells_by_distance(
                pairs.filter("verdict = 'compare'"), unique_points, radius_m
            )
        )
        if not metrics["n_large"]:
            return edges
        depth += 1
        edges = checkpoint(edges.distinct())
        unique_points = _distinct_points(gridded_points, depth)
        pairs = _subdivide_box_pairs(
            pairs.filter("verdict = 'split'"), edges, _bounding_boxes(unique_points)
        )


def _distinct_points(gridded_points: DataFrame, depth: int) -> DataFrame:
    """Return distinct coordinates with their box ``id`` at this depth and their ``parent`` box ID."""

    def box_id_expr(level: int) -> str:
        scale = f"{4.0**level!r}D"
        return f"struct(cell, floor(x % 1 * {scale}) AS x, floor(y % 1 * {scale}) AS y)"

    return gridded_points.selectExpr(
        "latitude",
        "longitude",
        f"{box_id_expr(depth)} AS id",
        f"{box_id_expr(depth - 1)} AS parent",
    ).distinct()


def _bounding_boxes(points: DataFrame) -> DataFrame:
    """Aggregate points into ``box`` structs with a point count, a sample point and bounds."""
    aggregations = named(
        n="count(*)",
        sample="min(struct(latitude, longitude))",
        south="min(latitude)",
        north="max(latitude)",
        west="min(longitude)",
        east="max(longitude)",
        cosine="min(cos(radians(latitude)))",
    )
    return (
        points.groupBy("id", "parent")
        .agg(*aggregations)
        .selectExpr("id.cell", "parent", "struct(id.cell, * EXCEPT (parent)) AS box")
    )


def _classify_box_pairs(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Keep box pairs that may be within the radius and add a ``verdict``: linked, compare or split."""
    min_distance = haversine_metres(
        "greatest(a.south - b.north, b.south - a.north, 0)",
        "greatest(a.west - b.east, b.west - a.east, 0)",
        "a.cosine * b.cosine",
    )
    verdict_expr = (
        f"CASE WHEN {distance_metres('a.sample', 'b.sample')} <= {radius_m} THEN 'linked'"
        f" WHEN a.n * b.n <= {MAX_COMPARISONS} THEN 'compare' ELSE 'split' END"
    )
    return pairs.filter(f"{min_distance} <= {radius_m}").selectExpr(
        "a", "b", f"{verdict_expr} AS verdict"
    )


def _link_cells_by_distance(
    pairs: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Compare small boxes point by point and return a cell edge for each pair within the radius."""
    box_points = points.selectExpr("id", "struct(latitude, longitude)")
    return (
        pairs.selectExpr("a.id AS in_a", "b.id AS in_b")
        .join(box_points.toDF("in_a", "p"), "in_a")
        .join(box_points.toDF("in_b", "q"), "in_b")
        .filter(f"{distance_metres('p', 'q')} <= {radius_m}")
        .selectExpr("in_a.cell AS a", "in_b.cell AS b")
    )


def _subdivide_box_pairs(
    pairs: DataFrame, edges: DataFrame, child_boxes: DataFrame
) -> DataFrame:
    """Expand box pairs into pairs of their child boxes, skipping cells that are already linked."""
    return (
        pairs.selectExpr("a.cell AS a", "b.cell AS b", "a.id AS in_a", "b.id AS in_b")
        .join(edges, ["a", "b"], "left_anti")
        .select("in_a", "in_b")
        .join(child_boxes.selectExpr("parent AS in_a", "box AS a"), "in_a")
        .join(child_boxes.selectExpr("parent AS in_b", "box AS b"), "in_b")
    )
