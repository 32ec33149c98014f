"""Tests for the stream that accepts or quarantines tickets. All clients, concerts and tickets are synthetic."""

from datetime import date

from polyloom.jobs.audience import streams
from polyloom.jobs.audience.queries import ticket_stream_validation
from polyloom.jobs.audience.streams import TicketValidation, judge_tickets
from polyloom.session import STATE_CHANGELOG_CONF_KEY, session_settings
from polyloom.sources.tables import SCHEMAS, read_tables
from polyloom.streaming.job import read_inbox_stream
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted,
    write_selected_tables,
)

CONCERT_DATE = date(2020, 5, 1)
PARTIES = [{"kind": "client", "party_key": key} for key in ("ann", "ann", "", None)]
PARTIES += [
    {"kind": "musician", "party_key": "bob"},
    {"kind": None, "party_key": "bob"},
]
CONCERTS = [
    {"performer": name, "concert_date": CONCERT_DATE}
    for name in ("Ash", "Ash", "", None)
] + [{"performer": "Elm"}]


def ticket(number, client="ann", performer="Ash", day=CONCERT_DATE):
    return {
        "ticket_id": number,
        "client": client,
        "performer": performer,
        "concert_date": day,
    }


def get_cached_relations(df):
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaf_nodes = [leaves.apply(i) for i in range(leaves.size())]
    return [
        node.cacheBuilder()
        for node in leaf_nodes
        if node.nodeName() == "InMemoryRelation"
    ]


def test_handles_nulls_empty_strings_and_duplicates_in_tickets_and_lookups(
    spark, tmp_path
):
    cases = [
        (ticket(1), "accepted"),
        (ticket(1, client=None), "missing_value"),
        (ticket(2, client="", performer=""), "accepted"),
        (ticket(3, performer=None), "missing_value"),
        (ticket(4, performer="Elm", day=None), "missing_value"),
        (ticket(5, client="Ann"), "unknown_client"),
        (ticket(6, client="bob", performer="Elm"), "unknown_client"),
        (ticket(7, performer="Elm"), "unknown_concert"),
    ]
    data_dir = write_selected_tables(
        tmp_path,
        attendances=[row for row, _ in cases] * 3,
        parties=PARTIES,
        concerts=CONCERTS,
    )
    assert collect_sorted(ticket_stream_validation(spark, data_dir)) == [
        (row["ticket_id"], outcome) for row, outcome in cases
    ]


def test_empty_lookups_yield_unknown_client(spark, tmp_path):
    data_dir = write_selected_tables(
        tmp_path, attendances=[ticket(1)], parties=[], concerts=[]
    )
    assert collect_sorted(ticket_stream_validation(spark, data_dir)) == [
        (1, "unknown_client")
    ]


def test_lookups_are_cached_by_first_batch_and_unpersisted_after_run(
    spark, tmp_path, monkeypatch
):
    def judge_tickets_spy(*dfs):
        validated_df = judge_tickets(*dfs)
        cache_loaded_by_batch.append(
            [
                cache.isCachedColumnBuffersLoaded()
                for cache in get_cached_relations(validated_df)
            ]
        )
        assert not any(
            cache.storageLevel().useMemory()
            for cache in get_cached_relations(validated_df)
        )
        return validated_df

    cache_loaded_by_batch = []
    monkeypatch.setattr(streams, "judge_tickets", judge_tickets_spy)
    data_dir = write_selected_tables(
        tmp_path, attendances=map(ticket, range(60)), parties=PARTIES, concerts=CONCERTS
    )
    assert ticket_stream_validation(spark, data_dir).count() == 60
    assert cache_loaded_by_batch == [[False, False], [True, True], [True, True]]
    assert not get_cached_relations(
        judge_tickets(
            *read_tables(spark, data_dir, "attendances", "parties", "concerts").values()
        )
    )


def test_hot_client_and_concert_keys_use_skew_joins_with_cached_lookups(
    spark, as_if_large, tmp_path
):
    range_df = spark.range(60_000, numPartitions=8)
    skewed_key = "string(IF(id % 3 = 0, 0, id))"
    date_expr = f"DATE '{CONCERT_DATE}' AS concert_date"
    tickets_df = range_df.selectExpr(
        "xxhash64(id) AS ticket_id",
        f"{skewed_key} AS client",
        f"{skewed_key} AS performer",
        date_expr,
    )
    parties_df = range_df.selectExpr("string(id) AS party_key", "'client' AS kind")
    concerts_df = range_df.selectExpr("string(id) AS performer", date_expr)
    with TicketValidation(
        spark, str(tmp_path), parties_df, concerts_df
    ).keeping_lookups():
        plan = get_executed_plan(judge_tickets(tickets_df, parties_df, concerts_df))
    assert "InMemoryTableScan" in plan and plan.count("SortMergeJoin(skew=true)") == 2


def make_validation_job(spark, job_dir):
    return TicketValidation(
        spark,
        str(job_dir),
        make_df(spark, "parties", PARTIES),
        make_df(spark, "concerts", CONCERTS),
    )


def write_to_inbox(spark, job_dir, ticket_ids):
    make_df(spark, "attendances", map(ticket, ticket_ids)).write.mode("append").parquet(
        str(job_dir / "inbox")
    )
    return read_inbox_stream(spark, str(job_dir / "inbox"), SCHEMAS["attendances"])


def list_state_versions(job_dir, extension):
    return {
        int(file.stem)
        for file in job_dir.glob(f"checkpoint/state/0/*/[0-9]*.{extension}")
    }


def test_catch_up_writes_state_snapshots_and_resumes_from_snapshot_or_changelog(
    spark, tmp_path
):
    job = make_validation_job(spark, tmp_path)
    with session_settings(spark, {STATE_CHANGELOG_CONF_KEY: "true"}):
        job.catch_up(write_to_inbox(spark, tmp_path, range(20)))
    job.catch_up(write_to_inbox(spark, tmp_path, range(10, 40)))
    job.catch_up(write_to_inbox(spark, tmp_path, range(60)))
    assert list_state_versions(tmp_path, "changelog") == {1} and list_state_versions(
        tmp_path, "zip"
    ) >= {2, 3}
    assert spark.conf.get(STATE_CHANGELOG_CONF_KEY, None) is None

    query = job.start(write_to_inbox(spark, tmp_path, range(80)), "1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert list_state_versions(tmp_path, "changelog") == {1, 4}
    assert collect_sorted(job.result()) == [
        (ticket_id, "accepted") for ticket_id in range(80)
    ]
