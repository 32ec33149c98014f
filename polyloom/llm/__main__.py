"""Run one corpus operator on a directory of tables and write its full output: documents, token files or a report."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from polyloom.llm import queries
from polyloom.llm.decontamination import drop_leaks
from polyloom.llm.mixing import mix_documents
from polyloom.llm.quality import keep_good_documents
from polyloom.llm.sharding import shard_documents
from polyloom.llm.simhash import drop_near_duplicates
from polyloom.llm.substring_dedup import remove_repeated_passages
from polyloom.llm.tables import read_corpus_table
from polyloom.llm.token_store import TokenStore
from polyloom.llm.vocabularies import vocabulary_path
from polyloom.plans.scratch import cleanup_scratch
from polyloom.session import build_session
from polyloom.sources import files
from polyloom.sources.outputs import write_table

# Jobs that return documents. Each takes a function that reads a table by name.
_TRANSFORM_JOBS: dict[str, Callable[[Callable[[str], DataFrame]], DataFrame]] = {
    "keep-good": lambda read: keep_good_documents(
        read("documents"), read("labels"), queries.QUALITY_THRESHOLD
    ),
    "drop-near-duplicates": lambda read: drop_near_duplicates(
        read("documents"), **queries.SIMHASH_PARAMS
    ),
    "cut-repeated-passages": lambda read: remove_repeated_passages(read("documents")),
    "drop-leaks": lambda read: drop_leaks(read("documents"), read("benchmark")),
    "mix": lambda read: mix_documents(read("documents"), **queries.MIX_PARAMS),
    "shard": lambda read: shard_documents(read("documents"), queries.NUM_SHARDS),
}
_REPORT_JOBS = {
    "count-tokens": queries.token_counts,
    "score-language": queries.language_model_scores,
    "score-quality": queries.quality_scores,
    "find-leaks": queries.benchmark_leaks,
    "find-neighbours": queries.nearest_neighbours,
}


def _run_job(spark: SparkSession, job: str, data_dir: str, output: str) -> str:
    def read(name: str) -> DataFrame:
        return read_corpus_table(spark, data_dir, name)

    if job == "store-tokens":
        store = TokenStore.write(
            read("documents"),
            output,
            vocabulary_path(queries.WORD_VOCABULARY),
            queries.EOS_TOKEN_ID,
        )
        return f"{store.n_tokens} tokens"
    result_df = (
        _TRANSFORM_JOBS[job](read)
        if job in _TRANSFORM_JOBS
        else _REPORT_JOBS[job](spark, data_dir)
    )
    return f"{write_table(result_df, output).count()} rows"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its output to a new directory and print the row or token count."""
    parser = argparse.ArgumentParser(prog="python -m polyloom.llm", description=__doc__)
    parser.add_argument(
        "job", choices=[*_TRANSFORM_JOBS, "store-tokens", *_REPORT_JOBS]
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("each --conf must be NAME=VALUE")

    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    try:
        print(
            f"Wrote {_run_job(spark, args.job, args.data, args.output)} to {args.output}"
        )
    finally:
        cleanup_scratch(spark)


if __name__ == "__main__":
    main()
