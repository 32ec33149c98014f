import re
from collections import Counter

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from polyloom.llm.decisions import row_key, join_documents
from polyloom.plans.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
)

DISTINCT_DOCUMENTS = [(n, generate_prose(n, 20), "web") for n in range(50)]


def make_numbered_documents(spark, rows):
    """Join each document to a decision row that holds a unique ``number``."""
    docs_df = materialize(documents(spark, rows), "documents")
    decisions_df = materialize(
        docs_df.select(row_key(docs_df), monotonically_increasing_id().alias("number")),
        "numbers",
    )
    return join_documents(decisions_df, docs_df)


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan()


def count_text_shuffles(node):
    if node.nodeName().endswith("QueryStage"):
        return count_text_shuffles(node.plan())
    children = node.children()
    child_shuffles = sum(
        count_text_shuffles(children.apply(i)) for i in range(children.size())
    )
    return child_shuffles + (
        node.nodeName() == "Exchange" and "text:string" in node.schema().catalogString()
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        DISTINCT_DOCUMENTS,
        DISTINCT_DOCUMENTS * 2 + make_edge_case_rows(),
        DISTINCT_DOCUMENTS
        + make_edge_case_rows()
        + [DISTINCT_DOCUMENTS[0], (None, None, None)] * 600,
    ],
    ids=["empty", "distinct", "repeated", "crowded"],
)
def test_each_decision_joins_to_exactly_one_document(spark, as_if_large, rows):
    result_df = materialize(make_numbered_documents(spark, rows), "result")
    assert result_df.columns == ["document", "number"]
    assert check_passthrough_and_count_rows(result_df.select("document.*")) == Counter(
        rows
    )
    assert result_df.select("number").distinct().count() == len(rows)


@pytest.mark.parametrize("copies", [1, 2])
def test_texts_are_shuffled_once(spark, as_if_large, copies):
    assert (
        count_text_shuffles(
            get_final_plan(
                make_numbered_documents(
                    spark, DISTINCT_DOCUMENTS[:9] + DISTINCT_DOCUMENTS[9:] * copies
                )
            )
        )
        == 1
    )


def test_heavily_duplicated_row_triggers_skew_join(spark, as_if_large):
    plan = get_final_plan(
        make_numbered_documents(
            spark, DISTINCT_DOCUMENTS + DISTINCT_DOCUMENTS[:1] * 20_000
        )
    )
    assert re.search(r"Join\(skew=true\).*Inner", plan.toString())
