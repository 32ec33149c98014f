"""Generate candidate entities for person records, scored by how well names and birth dates match.

Records and entities are assigned to blocks, each defined by a name blocking key and a birth date blocking key.
A record matches an entity through a block, and the block alone determines the match score. All entities in a block
are therefore tied and can be scored together, so a million people with the same name on both sides produce a few
rows per record rather than a cross product.

Names and birth dates stay in separate tables until each is filtered to the blocking keys present on the other side.
A person with many names and many birth dates therefore generates blocks only from keys that can match.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    inline,
    lit,
    map_from_arrays,
    nullif,
    regexp_substr,
    split,
    struct,
    when,
    xxhash64,
)

from polyloom.functions.names import (
    fingerprint,
    first_and_last_words,
    normalize_name,
    transliterate,
)
from polyloom.operators.fuzzy import close_pairs
from polyloom.operators.groups import latest_by
from polyloom.operators.joins import semi_join, skew_join
from polyloom.operators.ranking import top_n_per_group
from polyloom.plans.barriers import disable_broadcast, spread, with_column_no_pushdown
from polyloom.plans.parallel import run_concurrently
from polyloom.plans.scratch import materialize

# Match levels, best first, with each level's contribution to a score out of 100.
NAME_MATCH_SCORES = {
    "same_name": 60,
    "same_key": 55,
    "one_edit": 45,
    "initial": 35,
    "one_word": 15,
}
BIRTH_MATCH_SCORES = {
    "same_day": 40,
    "same_year": 30,
    "next_year": 20,
    "unknown": 10,
    "different": 0,
}

_BLOCKING_KEYS = ["name_block", "birth_block"]


def _normalize_people(people: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    """Return each person's normalised names and birth dates. A person with no birth date gets a null date row."""
    words = nullif(normalize_name(transliterate("name")), lit(""))
    parsed = with_column_no_pushdown(people, "words", words).select(
        id_column,
        fingerprint("words").alias("whole"),
        fingerprint(first_and_last_words("words")).alias("key"),
        regexp_substr(
            "birth_date", lit("[0-9]{4}-(?!00)[0-9]{2}-(?!00)[0-9]{2}")
        ).alias("day"),
        regexp_substr("birth_date", lit("[0-9]{4}")).cast("int").alias("year"),
    )
    normalized = materialize(parsed, f"{id_column}_forms")
    names = (
        normalized.where("whole IS NOT NULL")
        .select(id_column, "whole", "key")
        .distinct()
    )
    dates = (
        normalized.where("year IS NOT NULL").select(id_column, "day", "year").distinct()
    )
    undated = (
        normalized.groupBy(id_column)
        .agg(F.max("year").alias("year"))
        .where("year IS NULL")
    )
    return names, dates.unionByName(undated, allowMissingColumns=True)


def _tagged_block_key(tag: str, value: Column | str) -> Column:
    """Build a blocking key, or null if the value is null. The tag prevents collisions between key types."""
    return concat(lit(f"{tag}:"), value)


def _split_name_key() -> list[Column]:
    return [get(split("key", " "), position) for position in (0, 1)]


def _abbreviated_keys() -> list[Column]:
    """Return the variants of the name key with one of its two words abbreviated to an initial."""
    words = _split_name_key()
    return [
        fingerprint(concat(word.substr(1, 1), lit(" "), other))
        for word, other in (words, words[::-1])
    ]


def _build_entity_block_keys(
    names: DataFrame, births: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each entity's ``name_block`` keys and ``birth_block`` keys."""
    name_keys = [
        _tagged_block_key("whole", "whole"),
        _tagged_block_key("key", "key"),
        *[_tagged_block_key("abbreviation", key) for key in _abbreviated_keys()],
        *[_tagged_block_key("word", word) for word in _split_name_key()],
    ]
    birth_keys = [
        _tagged_block_key("day", "day"),
        coalesce(_tagged_block_key("year", "year"), lit("undated")),
        lit("any"),
    ]
    return (
        spread(names).select("entity", explode(array(*name_keys)).alias("name_block")),
        births.select("entity", explode(array(*birth_keys)).alias("birth_block")),
    )


def _probe_struct(level: Column | str, block: Column) -> Column:
    return struct(lit(level).alias("level"), block.alias("block"))


def _build_record_block_keys(
    names: DataFrame, births: DataFrame, entity_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the name and birth date blocking keys that each record probes, with the match level of each."""
    name_probes = [
        _probe_struct("same_name", _tagged_block_key("whole", "whole")),
        _probe_struct("same_key", _tagged_block_key("key", "key")),
        _probe_struct(
            "initial",
            when(col("key").rlike(r"\b\w\b"), _tagged_block_key("abbreviation", "key")),
        ),
        *[
            _probe_struct("initial", _tagged_block_key("key", key))
            for key in _abbreviated_keys()
        ],
        *[
            _probe_struct("one_word", _tagged_block_key("word", word))
            for word in _split_name_key()
        ],
    ]
    exact_probes = spread(names).select(
        "record", inline(array(*name_probes)).alias("name_match", "name_block")
    )
    similar_keys = close_pairs(
        names.select("key"), entity_names.selectExpr("key AS near_key"), max_distance=1
    )
    fuzzy_matches = skew_join(names, similar_keys.where("distance = 1"), ["key"])
    birth_probes = [
        _probe_struct("same_day", _tagged_block_key("day", "day")),
        _probe_struct("same_year", _tagged_block_key("year", "year")),
        *[
            _probe_struct("next_year", _tagged_block_key("year", col("year") + offset))
            for offset in (-1, 1)
        ],
        _probe_struct("unknown", lit("undated")),
        _probe_struct(
            when(col("year").isNull(), "unknown").otherwise("different"), lit("any")
        ),
    ]
    return (
        exact_probes.union(
            fuzzy_matches.select(
                "record", lit("one_edit"), _tagged_block_key("key", "near_key")
            )
        ),
        births.select(
            "record", inline(array(*birth_probes)).alias("birth_match", "birth_block")
        ),
    )


def _combine_block_keys(
    key_dfs: list[DataFrame], other_key_dfs: list[DataFrame], id_column: str
) -> DataFrame:
    """Combine each person's name and birth date blocking keys, keeping only keys present on the other side."""
    names, births = (
        semi_join(df, other, [column])
        for df, other, column in zip(key_dfs, other_key_dfs, _BLOCKING_KEYS)
    )
    # A single shared word is too weak a match unless the full birth date also matches.
    is_selective = ~col("name_block").startswith("word:") | col(
        "birth_block"
    ).startswith("day:")
    return skew_join(names, births, [id_column], residual=is_selective)


def _level_score(level_column: str, scores: dict[str, int]) -> Column:
    return map_from_arrays(lit(list(scores)), lit(list(scores.values())))[
        col(level_column)
    ]


def _select_best_block(matches: DataFrame, *keys: str) -> DataFrame:
    """Select the highest-scoring block per record and ``keys``, breaking ties by fewest entities."""
    return latest_by(
        matches,
        ["record", *keys],
        struct("score", -col("tied"), "name_match", *_BLOCKING_KEYS),
    )


@dataclass(frozen=True)
class Blocks:
    """A blocking index: ``probes`` holds the blocks each record looks up, and ``members`` the entities in each."""

    probes: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, records: DataFrame, entities: DataFrame) -> "Blocks":
        """Build blocks from inputs with ``record`` or ``entity``, ``name`` and ``birth_date`` columns.

        A person may span several rows. Each name is paired with each birth date, so either may be null in a row.
        """
        spark = records.sparkSession
        tasks = [
            partial(_normalize_people, records, "record"),
            partial(_normalize_people, entities, "entity"),
        ]
        record_dfs, entity_dfs = run_concurrently(spark, tasks)
        key_dfs = [
            *_build_record_block_keys(*record_dfs, entity_dfs[0]),
            *_build_entity_block_keys(*entity_dfs),
        ]
        key_dfs = run_concurrently(
            spark,
            [partial(materialize, df.dropna().distinct(), "forms") for df in key_dfs],
        )
        score = _level_score("name_match", NAME_MATCH_SCORES) + _level_score(
            "birth_match", BIRTH_MATCH_SCORES
        )
        probes = _combine_block_keys(key_dfs[:2], key_dfs[2:], "record").withColumn(
            "score", score
        )
        return cls(
            probes,
            materialize(
                _combine_block_keys(key_dfs[2:], key_dfs[:2], "entity"), "members"
            ),
        )

    def _summaries(self) -> DataFrame:
        aggs = count("*").alias("tied"), F.min("entity").alias("entity")
        return self.members.groupBy(*_BLOCKING_KEYS).agg(
            *aggs, bit_xor(xxhash64("entity")).alias("_contents")
        )

    def graded(self) -> DataFrame:
        """Return the best block for each ``record`` and each distinct set of entities that it matches.

        Each row has the match levels ``name_match`` and ``birth_match``, their ``score``, the number of ``tied``
        entities, and the smallest entity id as ``entity``.
        """
        matches = skew_join(
            self.probes, disable_broadcast(self._summaries()), _BLOCKING_KEYS
        )
        return _select_best_block(matches, "_contents").drop("_contents")

    def with_links(self, graded: DataFrame, links: DataFrame) -> DataFrame:
        """Return linked records' :meth:`graded` blocks, counting each ground-truth link in its best block."""
        linked = skew_join(graded.drop("entity"), links, ["record"])
        best_blocks = _select_best_block(
            semi_join(linked, self.members, ["entity", *_BLOCKING_KEYS]), "entity"
        )
        counts = best_blocks.groupBy("record", *_BLOCKING_KEYS).agg(
            count("*").alias("links")
        )
        return (
            semi_join(graded, links, ["record"])
            .join(counts, ["record", *_BLOCKING_KEYS], "left")
            .fillna({"links": 0})
        )

    def ranked(self, n: int) -> DataFrame:
        """Return each record's top ``n`` candidates, ranked in ``place`` by descending score and then by id.

        Ties go to the smaller id, so only the ``n`` smallest ids in each block need to be considered.
        """
        sizes = disable_broadcast(self._summaries().select(*_BLOCKING_KEYS, "tied"))
        top_members = (
            top_n_per_group(self.members, n, _BLOCKING_KEYS, ["entity"])
            .drop("place")
            .join(sizes, _BLOCKING_KEYS)
        )
        candidates = _select_best_block(
            skew_join(self.probes, disable_broadcast(top_members), _BLOCKING_KEYS),
            "entity",
        )
        return top_n_per_group(
            candidates.drop(*_BLOCKING_KEYS), n, ["record"], [desc("score"), "entity"]
        )


def rank_candidates(records: DataFrame, entities: DataFrame, n: int) -> DataFrame:
    """Return each record's top ``n`` candidates; see :class:`Blocks`."""
    return Blocks.of(records, entities).ranked(n)
