from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_low_quality_text,
    make_edge_case_rows,
    check_passthrough_and_count_rows,
    generate_prose,
)
from tests.support import make_df


def write_corpus(spark, corpus_dir, rows, labels, items):
    documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    make_df(spark, "item_id long, text string", items).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    """With a single source, the mixing stage samples each clean document once or twice."""
    item_text = generate_prose(777, 30)
    clean_rows = [(n, generate_prose(n, 60 + 9 * n), "web") for n in range(120)]
    low_quality_rows = [
        (n, generate_low_quality_text(n), "web") for n in range(200, 260)
    ]
    duplicate_rows = [
        (300, clean_rows[5][1], "web"),
        (301, clean_rows[119][1] + " Ta.", "web"),
        clean_rows[7],
    ]
    contaminated_rows = [(400, f"{generate_prose(400, 200)} {item_text}", "web")]
    edge_case_rows = [
        (doc_id, text, "web")
        for doc_id, text, _ in make_edge_case_rows()
        if doc_id not in (9003, 9004)
    ]
    labels = [(row[0], 1) for row in clean_rows] + [
        (row[0], 0) for row in low_quality_rows
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows
        + low_quality_rows
        + duplicate_rows
        + contaminated_rows
        + edge_case_rows,
        labels,
        [(1, item_text)],
    )

    sharded_df = corpus_pipeline.run(spark, corpus_dir)
    row_counts = check_passthrough_and_count_rows(
        sharded_df, replaced=("shard", "slot")
    )
    assert set(row_counts) == {
        *clean_rows,
        edge_case_rows[3],
        edge_case_rows[4],
        edge_case_rows[6],
        edge_case_rows[10],
    }
    assert Counter(row_counts.values()) == {1: 62, 2: 62}
    assignments = sharded_df.select("shard", "slot").collect()
    rows_per_shard = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in range(8) for slot in range(rows_per_shard[shard])
    ]


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
