"""Parse laureates from saved API responses, stored as a table of ``page_id`` and JSON ``body``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    from_json,
    length,
    lit,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from polyloom.functions.dates import extract_year
from polyloom.operators.groups import latest_by
from polyloom.plans.barriers import with_column_no_pushdown
from polyloom.plans.scratch import materialize
from polyloom.sources.json_text import with_json_object
from polyloom.sources.outputs import OutputFolder

# Maps API category codes to category names.
CATEGORIES = {
    "phy": "Physics",
    "che": "Chemistry",
    "med": "Medicine",
    "lit": "Literature",
    "pea": "Peace",
    "eco": "Economics",
}

_TEXT_SCHEMA = "struct<en string>"
_EVENT_SCHEMA = (
    f"struct<date string, place struct<city {_TEXT_SCHEMA}, country {_TEXT_SCHEMA}>>"
)
_AWARD_SCHEMA = f"awardYear string, category {_TEXT_SCHEMA}, categoryFullName {_TEXT_SCHEMA}, motivation {_TEXT_SCHEMA}"
_AFFILIATION_SCHEMA = f"name {_TEXT_SCHEMA}"
_RECORD_SCHEMA = f"""id string, givenName {_TEXT_SCHEMA}, familyName {_TEXT_SCHEMA}, gender string, birth {_EVENT_SCHEMA}, death {_EVENT_SCHEMA},
    prizes array<struct<{_AWARD_SCHEMA}, affiliations array<struct<{_AFFILIATION_SCHEMA}>>>>, _misshapen string"""


def get_category_name(code: str) -> str:
    """Return the category name for an API category code."""
    if code not in CATEGORIES:
        raise ValueError(f"Unknown category {code!r}; choose from {sorted(CATEGORIES)}")
    return CATEGORIES[code]


def _extract_json_elements(
    json_text: Column, field: str, as_strings: Column | None = None
) -> Column:
    """Return the JSON text of each element of an array field. Pass ``as_strings`` if it is already parsed as strings.

    Parsing as ``array<string>`` unquotes string elements, so one could be mistaken for an object. Such a string must
    contain escaped quotes, so only JSON containing them is reparsed as the slower ``array<variant>``, which keeps
    the distinction.
    """
    as_strings = (
        from_json(json_text, f"{field} array<string>")[field]
        if as_strings is None
        else as_strings
    )
    as_json = transform(
        from_json(json_text, f"{field} array<variant>")[field], lambda v: to_json(v)
    )
    return coalesce(
        when(as_strings.isNotNull() & json_text.contains('\\"'), as_json), as_strings
    )


def _parse_prizes_individually(record_json: Column) -> Column:
    """Parse a record's prizes one by one, so a malformed element becomes null instead of nulling the whole array."""

    def parse_prize(prize_json: Column) -> Column:
        affiliations = transform(
            _extract_json_elements(prize_json, "affiliations"),
            lambda x: from_json(x, _AFFILIATION_SCHEMA),
        )
        return from_json(prize_json, _AWARD_SCHEMA).withField(
            "affiliations", affiliations
        )

    return transform(_extract_json_elements(record_json, "prizes"), parse_prize)


def read_records(pages: DataFrame) -> DataFrame:
    """Return one row per record, including superseded versions. Invalid rows have a ``problem`` and the raw ``text``.

    Records are parsed individually, so a malformed record does not invalidate the rest of its page.
    """
    responses = with_json_object(pages, "body", "response", "laureates array<string>")
    elements = _extract_json_elements(
        col("body"), "laureates", col("response.laureates")
    )
    exploded = responses.select(
        "page_id",
        when(col("response.laureates").isNull(), struct("body")).alias("unusable"),
        posexplode_outer(elements).alias("position", "element"),
    )
    record = col("record")
    is_invalid_page = col("unusable").isNotNull()
    is_missing_id = col("position").isNotNull() & record["id"].isNull()
    parsed_record = from_json(
        "element", _RECORD_SCHEMA, {"columnNameOfCorruptRecord": "_misshapen"}
    )
    prizes = when(record["_misshapen"].isNull(), record["prizes"]).otherwise(
        _parse_prizes_individually(col("element"))
    )
    return with_column_no_pushdown(
        with_column_no_pushdown(exploded, "record", parsed_record), "prizes", prizes
    ).select(
        record["id"].alias("laureate_id"),
        "page_id",
        "position",
        record["givenName"]["en"].alias("given_name"),
        record["familyName"]["en"].alias("family_name"),
        record["gender"].alias("gender"),
        record["birth"]["date"].alias("birth_date"),
        record["birth"]["place"]["city"]["en"].alias("birth_city"),
        record["birth"]["place"]["country"]["en"].alias("birth_country"),
        record["death"]["date"].alias("death_date"),
        coalesce(array_size("prizes"), lit(0)).alias("prize_count"),
        "prizes",
        when(is_invalid_page, "unusable_response")
        .when(is_missing_id, "missing_id")
        .alias("problem"),
        when(is_invalid_page, col("unusable.body"))
        .when(is_missing_id, col("element"))
        .alias("text"),
    )


def parse_and_quarantine(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse the pages once, write invalid rows to ``quarantine``, and return all records."""
    records = materialize(read_records(pages), "laureate_records")
    rejected = records.where("problem IS NOT NULL").select(
        "page_id", "position", "problem", "text"
    )
    output.write_table("quarantine", rejected)
    return records


def current(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of each laureate's latest record by page, then position. Other columns are not shuffled."""
    version = struct("page_id", "position").alias("_version")
    versioned = records.where("laureate_id IS NOT NULL").select(
        "laureate_id", *columns, version
    )
    return latest_by(versioned, ["laureate_id"], "_version").drop("_version")


def import_laureates(pages: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the ``laureates`` table (with nested prizes) and the ``quarantine`` table, and return ``laureates``."""
    records = parse_and_quarantine(pages, output)
    columns = records.drop("laureate_id", "position", "problem", "text").columns
    return output.write_table("laureates", current(records, *columns))


def filter_by_category(records: DataFrame, code: str) -> DataFrame:
    """Return the laureates whose latest record has a prize in the category, with their prize count in that category."""
    category_name = get_category_name(code)
    prize_count = array_size(
        F.filter("prizes.category.en", lambda category: category == category_name)
    )
    with_prize_count = records.withColumn("category_prizes", prize_count)
    return current(
        with_prize_count, "given_name", "family_name", "category_prizes"
    ).where("category_prizes > 0")


def explode_prize_affiliations(records: DataFrame) -> DataFrame:
    """Return one row per laureate, prize and affiliation. An empty array still produces one row, with nulls."""
    laureates = current(records, "prizes")
    prizes = laureates.select(
        "laureate_id", posexplode_outer("prizes").alias("prize_index", "prize")
    )
    affiliations = prizes.select(
        "*", posexplode_outer("prize.affiliations").alias("index", "affiliation")
    )
    return affiliations.select(
        "laureate_id",
        (col("prize_index") + 1).alias("prize_no"),
        (col("index") + 1).alias("affiliation_no"),
        when(length("prize.awardYear") == 4, extract_year("prize.awardYear")).alias(
            "award_year"
        ),
        col("prize.category.en").alias("category"),
        col("prize.motivation.en").alias("motivation"),
        col("affiliation.name.en").alias("affiliation"),
    )
