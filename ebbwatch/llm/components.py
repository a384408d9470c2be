"""Connected components of a graph represented as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from ebbwatch.llm.tasks import materialize_narrow, repartition_narrow


def connected_components(edges: DataFrame, estimated_rows: int) -> DataFrame:
    """Map each node in ``edges`` (``node``, ``root``) to the smallest node in its component.

    The smallest node itself has no output row. ``estimated_rows`` is the approximate edge count.
    Alternates large-star and small-star steps (Kiveris et al., 2014): the edge count never grows,
    and the number of iterations is logarithmic in the component size. A node's neighbours are only
    aggregated with ``min``, never collected into a list.
    """
    endpoints = ("node", "root")
    oriented_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = materialize_narrow(
        oriented_edges.filter(col("node") != col("root")).distinct(), estimated_rows
    )
    while not _is_star_forest(edges):
        edges = materialize_narrow(
            _small_star(_large_star(edges, estimated_rows)).distinct(), estimated_rows
        )
    return edges


def _min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame, estimated_rows: int) -> DataFrame:
    """Replace each edge's ``root``, a potentially skewed join key, with its smallest neighbour."""
    joined = edges.join(
        repartition_narrow(_min_neighbours(edges, "root"), estimated_rows),
        "root",
        "left",
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges, "node"), "node")
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(source_node.alias("node"), col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        count("*").alias("links"), F.max("is_upper").alias("down")
    )
    return degrees.filter((col("down") == 1) & (col("links") > 1)).isEmpty()
