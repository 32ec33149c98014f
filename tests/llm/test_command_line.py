import pytest

from polyloom.llm.__main__ import main
from polyloom.llm.token_store import TokenStore
from tests.llm.corpus import read_sample_table
from tests.support import data_dir


def test_jobs_can_be_chained_and_refuse_to_overwrite_output(spark, tmp_path, capsys):
    main(
        [
            "drop-leaks",
            "--data",
            data_dir("sf0.001"),
            "--output",
            str(tmp_path / "documents.parquet"),
        ]
    )
    store_tokens_args = [
        "store-tokens",
        "--data",
        str(tmp_path),
        "--output",
        str(tmp_path / "tokens"),
    ]
    main(store_tokens_args)
    store = TokenStore.open(spark, str(tmp_path / "tokens"))
    assert f"Wrote {store.n_tokens} tokens" in capsys.readouterr().out
    assert (
        0 < store.documents().count() < len(read_sample_table("documents", "sf0.001"))
    )
    with pytest.raises(SystemExit):
        main(store_tokens_args)
    assert "exists already" in capsys.readouterr().err
