"""CLI tests, run in-process using the shared test SparkSession."""

import pytest

from polyloom import cli
from polyloom.jobs.graph.store import read_graph, store_graph
from polyloom.jobs.registry import get_all_queries
from polyloom.sources.tables import read_table
from tests.support import data_dir


def test_list_prints_every_query_with_its_docstring(capsys):
    cli.main(["list"])
    stdout = capsys.readouterr().out
    assert all(
        f"  {name}" in stdout and query.__doc__ in stdout
        for name, query in get_all_queries().items()
    )


def test_query_accepts_parameters_and_writes_output(spark, tmp_path):
    folder = data_dir("sf0.001")
    output = str(tmp_path / "towns")
    param_args = [
        "--set",
        "more_than=0",
        "--set",
        "start=1900-01-01",
        "--set",
        "end=2100-01-01",
    ]
    cli.main(
        [
            "query",
            "busy_municipalities",
            "--data",
            folder,
            "--output",
            output,
            *param_args,
        ]
    )
    concerts_df = read_table(spark, folder, "concerts").dropna(
        subset=["municipality", "concert_date"]
    )
    assert spark.read.parquet(output).groupBy().sum().first()[0] == concerts_df.count()


def test_orders_import_overwrites_only_with_replace_flag(spark, tmp_path, capsys):
    (tmp_path / "orders.json").write_text('{"_id": "a"}\n{"_id": "a"}\n{"_id": "b"}\n')
    command = [
        "orders",
        "--input",
        str(tmp_path / "orders.json"),
        "--output",
        str(tmp_path / "out"),
    ]
    cli.main(command)
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "pass --replace" in capsys.readouterr().err
    cli.main([*command, "--replace"])
    assert [
        spark.read.parquet(str(path)).count() for path in sorted(tmp_path.glob("out/*"))
    ] == [2, 1]


def test_rerun_queries_stored_orders_without_reimporting(
    spark, odd_dir, tmp_path, capsys
):
    command = [
        "order-questions",
        "--output",
        str(tmp_path),
        "--country",
        "Spain",
        "--rows",
        "999",
    ]
    cli.main([*command, "--data", odd_dir])
    first_out = capsys.readouterr().out
    cli.main(command)
    assert (
        sorted(capsys.readouterr().out.splitlines()) == sorted(first_out.splitlines())
        and "per_country" in first_out
    )


def test_stored_graph_loads_from_path_alone(spark, odd_dir, tmp_path, capsys):
    store_graph(read_graph(spark, odd_dir), str(tmp_path / "graph"))
    cli.main(
        [
            "graph-questions",
            "--graph",
            str(tmp_path / "graph"),
            "--output",
            str(tmp_path / "answers"),
        ]
    )
    assert len(list(tmp_path.glob("answers/*/_SUCCESS"))) == 7
    cli.main(
        [
            "match-pattern",
            "--input",
            str(tmp_path / "graph"),
            "--pattern",
            '[[null, "voc:subject", "?c"]]',
        ]
    )
    assert "Laureates_in_Physics" in capsys.readouterr().out


def test_stream_processes_available_input_files(spark, odd_dir, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    read_table(spark, odd_dir, "attendances").write.parquet(input_dir)
    cli.main(
        [
            "stream",
            "daily-tickets",
            "--input",
            input_dir,
            "--output",
            str(tmp_path / "job"),
        ]
    )
    assert "2020-03-29" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("query nothing --data d", "no query"),
        ("query top_songwriters --data d --set size=3", "no parameter"),
        ("query top_songwriters --data d --set n=many", "cannot read"),
        ("stream ticket-validation --input i --output o", "needs --data"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit):
        cli.main(arguments.split())
    assert complaint in capsys.readouterr().err
