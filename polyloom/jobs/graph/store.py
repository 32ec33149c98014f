"""Read and write the triple store."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from polyloom.operators.patterns import Graph
from polyloom.sources import files
from polyloom.sources.outputs import write_table
from polyloom.sources.tables import SCHEMAS, read_table

PREFIXES = {
    "res": "http://graph.example/resource/",
    "cat": "http://graph.example/resource/Category:",
    "ont": "http://graph.example/ontology/",
    "prop": "http://graph.example/property/",
    "voc": "http://vocab.example/",
    "ent": "http://base.example/entity/",
    "claim": "http://base.example/claim/",
}
_PREFIX_FILE = "_prefixes.json"


def read_graph(
    spark: SparkSession, data_dir: str, prefixes: Mapping[str, str] = PREFIXES
) -> Graph:
    """Read the raw triples table as a graph."""
    return Graph(read_table(spark, data_dir, "triples"), prefixes)


def store_graph(graph: Graph, path: str, *, replace: bool = False) -> Graph:
    """Write the deduplicated triples and return the stored graph.

    Files are sorted by predicate and subject so that readers can skip Parquet pages a pattern does not need.
    Partitioning by predicate is impractical: vocabularies have tens of thousands of predicates, mostly rare.
    """
    deduplicated_df = graph.triples.distinct().sortWithinPartitions("p", "s")
    stored_df = write_table(deduplicated_df, path, replace=replace)
    files.write_text(
        stored_df.sparkSession,
        f"{path}/{_PREFIX_FILE}",
        json.dumps(dict(graph.prefixes), indent=2),
    )
    return Graph(stored_df, graph.prefixes, deduplicated=True)


def open_graph(spark: SparkSession, path: str) -> Graph:
    """Open a graph written by :func:`store_graph`, using the prefixes saved with it."""
    prefixes = json.loads(files.read_text(spark, f"{path}/{_PREFIX_FILE}"))
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(files.escape_glob(path))
    return Graph(triples, prefixes, deduplicated=True)


def compute_predicate_stats(stored_graph: Graph) -> DataFrame:
    """Count the triples, distinct subjects and distinct objects for each predicate of a stored graph.

    Subjects and objects are counted in separate column-pruned scans because a single aggregation would expand
    every row into three.
    """
    triples_per_subject = stored_graph.triples.groupBy("p", "s").count()
    subject_counts = triples_per_subject.groupBy("p").agg(F.sum("count"), count("*"))
    object_counts = stored_graph.triples.drop("s").distinct().groupBy("p").count()
    return subject_counts.join(object_counts, "p").toDF(
        "p", "triple_count", "subject_count", "object_count"
    )
