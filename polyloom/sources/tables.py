"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

SCHEMAS = {
    "parties": """party_key string, kind string, name string, f_name string, surname string, mobile bigint,
        phone bigint, birthdate date, nationality string, address string""",
    "albums": """pair string, performer string, format string, title string, rel_date date, publisher string,
        manager bigint, change_no bigint""",
    "tracks": """pair string, track_no int, title string, writer string, cowriter string, studio string,
        rec_date date""",
    "involvement": "band string, musician string, role string, start_d date, end_d date",
    "concerts": """performer string, concert_date date, municipality string, manager bigint, tour string,
        tour_manager bigint, performances array<struct<songtitle string, songwriter string>>""",
    "attendances": """ticket_id bigint, client string, performer string, concert_date date,
        purchased_at timestamp_ntz""",
    "flowers": """nombre_flor string, nombre_cientifico string, coste_unitario decimal(9,2), temporada string,
        flor_sustituta string""",
    "bouquets": """referencia string, nombre_ramo string, disponible_desde date, disponible_hasta date,
        precio decimal(9,2)""",
    "bunches": "ramo string, flor string, unidades decimal(9,3)",
    "landing_lines": "line_id bigint, file_name string, content string",
    "laureate_pages": "page_id bigint, fetched_at timestamp_ntz, body string",
    "triples": "s string, p string, o string, o_kind string, o_lang string, o_datatype string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def select_parties_by_kind(
    parties_df: DataFrame, kind: str, *attributes: str
) -> DataFrame:
    """Select parties of one kind, aliasing the unique key to ``kind`` to match the join key in other tables."""
    return parties_df.where(col("kind") == kind).select(
        col("party_key").alias(kind), *attributes
    )


def select_file_lines(landing_lines_df: DataFrame, file_name: str) -> DataFrame:
    """Select ``line_id`` and ``content`` for a single landing file."""
    return landing_lines_df.where(col("file_name") == file_name).select(
        "line_id", "content"
    )
