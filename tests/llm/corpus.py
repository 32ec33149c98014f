"""Small test corpora. All texts defined here are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from polyloom.sources.tables import table_path
from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = """row row_key digest document size score copies fingerprint component node shard slot offset spans cut
    n_tokens n_words held_out statistics group _slice _repeated _left_hash a.b""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a frequency distribution resembling natural language."""
    rng = random.Random(str(seed))
    syllables = "ta re mi lo ku sen dar vi po né ul ber".split()
    sentences = []
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentence_words = [
            "".join(rng.choices(syllables, k=rng.choice((1, 2, 2, 3, 4))))
            for _ in range(length)
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def generate_low_quality_text(seed: int) -> str:
    """Generate deliberately corrupted prose: all uppercase, symbol-heavy, or highly repetitive."""
    tokens = generate_prose(seed, 40 + seed).split()
    corrupted_variants = (
        [f"{word.upper()}!!" for word in tokens],
        [f"{word}###" for word in tokens],
        [word for word in tokens[:4] for _ in range(len(tokens) // 4)],
    )
    return " ".join(corrupted_variants[seed % 3])


def words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, duplicate rows, and duplicate or extreme IDs."""
    return [
        (first_id, None, "web"),
        (first_id + 1, "", None),
        (first_id + 2, " \t\n\v\f\r ", "web"),
        (first_id + 3, "One", "Web"),
        (first_id + 4, "ÉCOLE no break \x1c\x00 😀𓀀 é <s> </s> <|endoftext|> İß", "é"),
        (first_id + 5, generate_prose(-1, 30_000), "books"),
        (first_id + 6, generate_prose(-2, 80), "web"),
        (first_id + 6, generate_prose(-2, 80), "web"),
        (first_id + 6, generate_prose(-3, 80), None),
        (None, generate_prose(-2, 80), "web"),
        (None, None, None),
        (None, None, None),
        (-(2**63), generate_prose(-4, 60), "books"),
        (2**63 - 1, generate_prose(-4, 60), "books"),
    ]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame with an extra column for each name in ``COLLIDING_COLUMNS``."""
    extra_columns = [lit(f"own {name}").alias(name) for name in COLLIDING_COLUMNS]
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .repartition(partitions)
        .select("*", *extra_columns)
    )


def check_passthrough_and_count_rows(
    result_df: DataFrame, replaced: tuple[str, ...] = ()
) -> Counter:
    """Assert that extra columns not in ``replaced`` are unchanged, and count each (doc_id, text, source) row."""
    rows = result_df.collect()
    assert result_df.columns[: 3 + len(COLLIDING_COLUMNS)] == [
        "doc_id",
        "text",
        "source",
        *COLLIDING_COLUMNS,
    ]
    assert all(
        row[name] == f"own {name}"
        for row in rows
        for name in COLLIDING_COLUMNS
        if name not in replaced
    )
    return Counter(row[:3] for row in rows)


def read_sample_table(name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(table_path(data_dir(scale), name)).to_pylist()
