"""Multi-hop graph queries: traversal, connected components and PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from polyloom.operators.centrality import page_rank
from polyloom.operators.components import connected_components
from polyloom.operators.patterns import Graph
from polyloom.operators.traversal import compute_distances_to, find_nearest_neighbour

INFLUENCED_BY = "claim:P737"


def get_category_tree_members(graph: Graph, root: str) -> DataFrame:
    """Return each ``member`` of a category or its subcategories, with its shallowest ``category`` and ``depth``."""
    depths = compute_distances_to(graph.links("voc:broader"), graph.iri(root))
    return find_nearest_neighbour(graph.links("voc:subject"), depths).toDF(
        "member", "category", "depth"
    )


def find_identity_clusters(graph: Graph) -> DataFrame:
    """Return each sameAs-linked ``resource`` with its cluster's ``canonical`` (smallest) IRI and ``cluster_size``."""
    return connected_components(graph.links("voc:sameAs")).toDF(
        "resource", "canonical", "cluster_size"
    )


def influenced_by(graph: Graph, origin: str) -> DataFrame:
    """Return each ``entity`` influenced by ``origin``, its distance in ``hops`` and its direct influencer ``via``."""
    origin = graph.iri(origin)
    edges = graph.links(INFLUENCED_BY)
    nearest = find_nearest_neighbour(
        edges.where(col("src") != origin), compute_distances_to(edges, origin)
    )
    return nearest.selectExpr("src AS entity", "hops + 1 AS hops", "dst AS via")


def compute_influence_scores(
    graph: Graph, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``entity``'s PageRank ``score`` and in-degree (``followers``) over influenced-by edges."""
    return page_rank(graph.links(INFLUENCED_BY), iterations, damping).toDF(
        "entity", "score", "followers"
    )
