"""A spatial grid index that turns a bounding box intersection search into an equi-join.

A box is defined by the columns ``west``, ``south``, ``east`` and ``north``; bounds are inclusive.
"""

from pyspark.sql import DataFrame

BOX = ["west", "south", "east", "north"]
CELL = ["cell_x", "cell_y"]


def with_cells(boxes: DataFrame, cell_size_deg: float | str) -> DataFrame:
    """Explode each box into one row per grid cell it intersects. ``cell_size_deg`` is the cell side length."""
    x_indices = f"sequence({cell_index('west', cell_size_deg)}, {cell_index('east', cell_size_deg)})"
    y_indices = f"sequence({cell_index('south', cell_size_deg)}, {cell_index('north', cell_size_deg)})"
    with_cell_x = boxes.selectExpr("*", f"explode({x_indices}) AS cell_x")
    return with_cell_x.selectExpr("*", f"explode({y_indices}) AS cell_y")


def cell_index(coordinate: str, cell_size_deg: float | str) -> str:
    """Return a SQL expression for the index of the cell containing a longitude or latitude."""
    return f"floor({coordinate} / double({cell_size_deg}))"


def nest_box(boxes: DataFrame, name: str) -> DataFrame:
    """Nest the box columns in a struct to avoid name collisions when joining to other boxes."""
    box_cols = ", ".join(BOX)
    return boxes.selectExpr(f"* EXCEPT ({box_cols})", f"struct({box_cols}) AS {name}")


def intersects_box(other: str) -> str:
    """Return a SQL predicate for whether the row's box intersects the box in the struct ``other``."""
    return f"""west <= {other}.east AND {other}.west <= east
        AND south <= {other}.north AND {other}.south <= north"""


def intersects_in_reference_cell(other: str, cell_size_deg: float | str) -> str:
    """Like :func:`intersects_box`, but true in only one of the shared cells, to avoid duplicate matches."""
    return f"""{intersects_box(other)}
        AND cell_x = {cell_index(f'greatest(west, {other}.west)', cell_size_deg)}
        AND cell_y = {cell_index(f'greatest(south, {other}.south)', cell_size_deg)}"""
