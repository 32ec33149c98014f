"""Predefined graph queries. Load the graph once, then run and export the queries as often as needed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from polyloom.jobs.graph import profiles, questions
from polyloom.jobs.graph.store import open_graph, read_graph, store_graph
from polyloom.operators.joins import union_all
from polyloom.operators.patterns import Graph
from polyloom.operators.ranking import get_pages_at_offsets
from polyloom.plans.parallel import run_concurrently
from polyloom.sources.outputs import OutputFolder
from polyloom.sources.quoted_csv import round_trip_csv

VALUE_COLUMNS = [f"value_{position}" for position in range(1, 7)]


@dataclass(frozen=True)
class QuestionConfig:
    """Parameters for the predefined queries."""

    category: str = "cat:Laureates_in_Physics"
    product: str = "res:Zelvamail"
    homepage: str = "https://zelvamail.example/"
    product_type: str = "res:Webmail"
    author: str = "res:Orvanta_Labs"
    page_size: int = 6
    page_offsets: Sequence[int] = (0, 6)
    typed_resource: str = "res:Velmorra"
    types: Sequence[str] = ("res:Member_states", "res:City")
    smaller_place: str = "res:Tarsuno"
    larger_place: str = "res:New_Okkel"

    def questions(self, graph: Graph) -> dict[str, Callable[[], DataFrame]]:
        """Return a mapping of query name to a callable that builds its result."""
        pagination_args = questions.CREATOR_COLUMNS, self.page_size, self.page_offsets
        places = self.smaller_place, self.larger_place
        return {
            "category_profiles": lambda: profiles.sort_by_label(
                profiles.get_member_profiles(graph, self.category)
            ),
            "resource_authors_languages": lambda: questions.get_authors_and_languages(
                graph, self.product
            ),
            "resource_by_homepage": lambda: questions.get_languages_by_homepage(
                graph, self.homepage, self.product_type
            ),
            "products_of_author": lambda: questions.get_products_by_author(
                graph, self.author
            ),
            "creators_page": lambda: get_pages_at_offsets(
                questions.get_creators(graph), *pagination_args
            ),
            "ask_fact_holds": lambda: questions.has_types(
                graph, self.typed_resource, self.types
            ),
            "ask_smaller_population": lambda: questions.has_smaller_population(
                graph, *places
            ),
        }


def answer_questions(
    spark: SparkSession,
    graph_path: str,
    output: OutputFolder,
    config: QuestionConfig = QuestionConfig(),
) -> DataFrame:
    """Run each query on a stored graph and export it as CSV. Return all rows as ``question`` and ``VALUE_COLUMNS``."""

    def export_result(name: str, query_fn: Callable[[], DataFrame]) -> DataFrame:
        result_df = query_fn()
        string_df = result_df.select(
            *[col(column).cast("string") for column in result_df.columns]
        )
        exported_df = round_trip_csv(
            string_df, output.path(name), replace=output.replace
        )
        return exported_df.toDF(*VALUE_COLUMNS[: len(result_df.columns)]).withColumn(
            "question", lit(name)
        )

    queries = config.questions(open_graph(spark, graph_path))
    results = run_concurrently(
        spark,
        [partial(export_result, name, query_fn) for name, query_fn in queries.items()],
    )
    return union_all(results).select("question", *VALUE_COLUMNS)


def load_and_answer(
    spark: SparkSession, source_dir: str, output: OutputFolder
) -> DataFrame:
    """Store the source triples as ``graph`` under ``output`` and export the query results to the same folder."""
    store_graph(
        read_graph(spark, source_dir), output.path("graph"), replace=output.replace
    )
    return answer_questions(spark, output.path("graph"), output)
