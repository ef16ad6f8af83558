"""Connected components, and networks of people linked by shared employers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.skew import salted_join
from cohortlens.session import checkpoint_dir


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.where("node > root").distinct().checkpoint()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that isn't the smallest of its component.

    edges has columns node and root of one type, in any direction.  Every
    round points each node's neighbours at the smallest one (first among all
    neighbours, then among smaller ones), so the rounds grow with the
    logarithm of the longest chain.  Minima are combined before the shuffle
    and one row per node is joined back, so the links of a node with very many
    can be split over tasks.  Every round ends in the shared checkpoint
    folder: a lost executor costs one round.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _tidy(edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")))
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.union(edges.select("root", "node")).toDF("x", "y")
        least = both.groupBy("x").agg(F.min("y").alias("m")).select(
            F.col("x").alias("at"), F.least("x", "m").alias("m"))
        larger = both.where("y > x").join(least, F.col("x") == F.col("at")).select(
            F.col("y").alias("node"), F.col("m").alias("root"))
        edges = _tidy(larger)
        least = edges.groupBy("node").agg(F.min("root").alias("m")).withColumnRenamed("node", "at")
        smaller = edges.join(least, F.col("node") == F.col("at"))
        edges = _tidy(smaller.select(F.col("root").alias("node"), F.col("m").alias("root")).union(
            least.select("at", "m")))
        before, now = now, _state(edges)
    return edges


def employer_edges(persons: DataFrame) -> DataFrame:
    """Distinct (public_identifier, company) edges from a ``companies`` array."""
    return (persons.select("public_identifier", F.explode("companies").alias("company"))
            .distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """public_identifier, component_id (least id in the component), component_size.

    ``nodes`` has one row per person; ``edges`` links persons to companies.
    All people of a company are linked to its smallest identifier, never to
    each other.  Persons without edges are components of their own.
    """
    checkpoint_dir(nodes.sparkSession)
    edges = edges.select("public_identifier", "company").checkpoint()
    firsts = edges.groupBy("company").agg(F.min("public_identifier").alias("root"))
    links = edges.join(firsts, "company").select(F.col("public_identifier").alias("node"), "root")
    labels = nodes.join(smallest_reachable(links), F.col("public_identifier") == F.col("node"), "left").select(
        "public_identifier", F.coalesce("root", "public_identifier").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    # a common employer can link a large share of all people into one component
    return (salted_join(sizes, labels, ["label"], "public_identifier")
            .select("public_identifier", F.col("label").alias("component_id"),
                    F.col("component_size").cast("long")))
