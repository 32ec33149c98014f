"""Graph pattern matching over a table of triples.

A pattern is a ``(subject, predicate, object)`` tuple. Each position holds a variable (``"?person"``), an IRI
(in full or as ``"prefix:name"``), a :class:`Literal`, or ``ANY``. Patterns compile to filtered scans and are
joined in the given order where shared variables allow, so put the most selective pattern first::

    graph.select(
        ["person", "place_name"],
        ("?person", "voc:subject", "cat:Poets"),
        optional(
            ("?person", "ont:birthPlace", "?place"),
            ("?place", "voc:label", "?place_name"),
            filter_by_language("?place_name", "en"),
        ),
    )

A bound variable is a term, ``struct<value, kind, lang, datatype>``, so an IRI never equals a literal with
the same string value. An unbound variable is null.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from polyloom.functions.numbers import numeric_sort_key, parse_number
from polyloom.operators.joins import anti_join, skew_join, union_all

ANY = None
NUMERIC_DATATYPES = (
    "xsd:integer",
    "xsd:nonNegativeInteger",
    "xsd:decimal",
    "xsd:double",
)

_COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}
_OBJECT_COLUMNS = ("o", "o_kind", "o_lang", "o_datatype")
_TERM_SQL_TEMPLATE = "named_struct('value', {}, 'kind', {}, 'lang', {}, 'datatype', {})"
_TERM_SQL_BY_POSITION = {
    "s": _TERM_SQL_TEMPLATE.format("s", "'iri'", "''", "''"),
    "p": _TERM_SQL_TEMPLATE.format("p", "'iri'", "''", "''"),
    "o": _TERM_SQL_TEMPLATE.format(*_OBJECT_COLUMNS),
}


@dataclass(frozen=True)
class Literal:
    """An RDF literal, used as a constant in the object position."""

    value: str
    lang: str = ""
    datatype: str = ""


@dataclass(frozen=True)
class Filter:
    """A predicate on terms. It applies to its whole group, regardless of its position in the group."""

    predicate: Callable[..., Column]
    variables: tuple[str, ...]


@dataclass(frozen=True)
class OptionalGroup:
    """Query parts that extend a solution if they all match and otherwise leave it unchanged."""

    parts: tuple


TriplePattern = tuple[str | None, str | None, str | Literal | None]
QueryPart = TriplePattern | Filter | OptionalGroup


def optional(*parts: QueryPart) -> OptionalGroup:
    """Create an optional group, like SPARQL ``OPTIONAL``. Groups can be nested."""
    return OptionalGroup(parts)


def filter_by(predicate: Callable[..., Column], *variables: str) -> Filter:
    """Create a filter that keeps solutions where ``predicate``, applied to the variables' terms, is true."""
    return Filter(predicate, tuple("?" + name.removeprefix("?") for name in variables))


def filter_by_language(variable: str, lang: str) -> Filter:
    """Create a filter that requires the variable to be a literal with exactly this language tag."""
    return filter_by(
        lambda term: (term["kind"] == "literal") & (term["lang"] == lang), variable
    )


def _numeric_literal_value(term: Column) -> Column:
    return when(
        (term["kind"] == "literal") & term["datatype"].isin(*NUMERIC_DATATYPES),
        term["value"],
    )


def number(term: Column) -> Column:
    """Parse a well-formed numeric literal as a double. Return null for any other term."""
    return parse_number(_numeric_literal_value(term))


def parse_query_parts(parts: Sequence) -> list[QueryPart]:
    """Parse query parts from JSON lists and objects. Already parsed parts are returned unchanged.

    A pattern is a three-element list whose object may be ``{"value": ..., "lang": ..., "datatype": ...}``. The other
    forms are ``{"optional": [parts]}``, ``{"language": ["?name", "en"]}`` and ``{"number": ["?size", ">=", 5]}``,
    where the right operand may also be a variable.
    """

    def parse_part(part) -> QueryPart:
        match part:
            case Filter() | OptionalGroup():
                return part
            case [subject, predicate, obj]:
                return (
                    subject,
                    predicate,
                    Literal(**obj) if isinstance(obj, dict) else obj,
                )
            case {"optional": nested_parts}:
                return optional(*parse_query_parts(nested_parts))
            case {"language": [variable, lang]}:
                return filter_by_language(variable, lang)
            case {
                "number": [variable, op, operand]
            } if op in _COMPARISON_OPERATORS and _is_variable(operand):
                return filter_by(
                    lambda *terms: _COMPARISON_OPERATORS[op](*map(number, terms)),
                    variable,
                    operand,
                )
            case {"number": [variable, op, int() | float() as operand]} if (
                op in _COMPARISON_OPERATORS
            ):
                return filter_by(
                    lambda term: _COMPARISON_OPERATORS[op](number(term), operand),
                    variable,
                )
        raise ValueError(
            f"Cannot read {part!r} as a pattern, an optional group or a filter"
        )

    return [parse_part(part) for part in parts]


def _is_variable(place: object) -> bool:
    return isinstance(place, str) and place.startswith("?")


class _ColumnAliases(dict[str, str]):
    """Generated column names for variables and constant subjects.

    Spark resolves column names case-insensitively, so ``?x`` and ``?X`` would otherwise collide.
    """

    def __missing__(self, place: str) -> str:
        return self.setdefault(place, f"term{len(self)}")

    def condition(self, query_filter: Filter) -> Column:
        """Apply a filter's predicate to the columns of its variables."""
        return query_filter.predicate(
            *[col(self[name]) for name in query_filter.variables]
        )


@dataclass(frozen=True)
class _Solutions:
    """An intermediate query result.

    ``rows`` has a term column for each name in ``bound``. ``required`` omits optional groups and binds only
    the names in ``certain``, which are never null.
    """

    rows: DataFrame
    required: DataFrame
    bound: frozenset[str]
    certain: frozenset[str]

    def _shared(self, other: "_Solutions", aliases: _ColumnAliases) -> list[str]:
        shared_vars = self.bound & other.bound
        if not shared_vars:
            raise ValueError(
                "Each part must share a variable or its subject with another part of its group"
            )
        if nullable_vars := shared_vars - (self.certain & other.certain):
            raise ValueError(
                f"Cannot join on {sorted(nullable_vars)}, which may be unbound; nest the group"
            )
        return sorted(aliases[name] for name in shared_vars)

    def join(self, other: "_Solutions", aliases: _ColumnAliases) -> "_Solutions":
        """Inner join two solution sets on their shared variables and constant subjects."""
        keys = self._shared(other, aliases)
        joined_df = skew_join(self.rows, other.rows, keys)
        required_df = (
            joined_df
            if self.rows is self.required
            else skew_join(self.required, other.required, keys)
        )
        return _Solutions(
            joined_df,
            required_df,
            self.bound | other.bound,
            self.certain | other.certain,
        )

    def extend(
        self, other: "_Solutions", filters: Sequence[Filter], aliases: _ColumnAliases
    ) -> "_Solutions":
        """Extend these solutions with their matches in an optional group, keeping unmatched solutions.

        A left join would process all matches of a hot subject in one task. Instead, ``other`` is padded with a row
        of nulls for each missing key and then inner joined, which lets Spark split skewed partitions on either side.
        """
        keys = self._shared(other, aliases)
        bound_vars = self.bound | other.bound
        _validate_filter_variables(filters, bound_vars)
        if filters:
            residual = reduce(operator.and_, map(aliases.condition, filters))
            keyed_df = self.rows.withColumn("_whole", struct(*self.rows.columns))
            matched_df = skew_join(keyed_df, other.rows, keys, residual=residual)
            extended_df = union_all(
                [matched_df, anti_join(keyed_df, matched_df, ["_whole"])]
            ).drop("_whole")
        else:
            sides = (self.required, False), (other.required, True)
            flags_df = union_all(
                df.select(*keys, lit(in_optional).alias("_held"))
                for df, in_optional in sides
            )
            missing_keys_df = (
                flags_df.groupBy(*keys)
                .agg(F.max("_held").alias("_held"))
                .where("NOT _held")
                .drop("_held")
            )
            extended_df = skew_join(
                self.rows, union_all([other.rows, missing_keys_df]), keys
            )
        return _Solutions(extended_df, self.required, bound_vars, self.certain)

    def where(self, query_filter: Filter, aliases: _ColumnAliases) -> "_Solutions":
        """Apply a filter whose variables are all bound by these solutions."""
        filtered_df = self.rows.where(aliases.condition(query_filter))
        filter_separately = self.rows is not self.required and self.certain.issuperset(
            query_filter.variables
        )
        return replace(
            self,
            rows=filtered_df,
            required=(
                self.required.where(aliases.condition(query_filter))
                if filter_separately
                else filtered_df
            ),
        )


def _validate_filter_variables(
    filters: Sequence[Filter], bound_vars: frozenset[str]
) -> None:
    if (
        unbound_vars := {
            name for query_filter in filters for name in query_filter.variables
        }
        - bound_vars
    ):
        raise ValueError(
            f"Filters mention {sorted(unbound_vars)}, which no pattern in their reach binds"
        )


@dataclass(frozen=True)
class Graph:
    """A table of triples with the columns ``s, p, o, o_kind, o_lang, o_datatype``.

    Graphs have set semantics, so scans deduplicate. Set ``deduplicated`` for a stored graph to skip that shuffle.
    """

    triples: DataFrame
    prefixes: Mapping[str, str] = field(default_factory=dict)
    deduplicated: bool = False

    def iri(self, name: str) -> str:
        """Expand a name with a known prefix to a full IRI. Any other name is treated as a full IRI."""
        prefix, colon, local_name = name.partition(":")
        return (
            self.prefixes[prefix] + local_name
            if colon and prefix in self.prefixes
            else name
        )

    def edges(self, *predicates: str) -> DataFrame:
        """Return the triples with any of the given predicates, including duplicates."""
        # Unlike isin, OR-ed equalities let Spark prune this scan if a later filter selects a different predicate.
        return self.triples.where(
            reduce(operator.or_, [self._equals("p", name) for name in predicates])
        )

    def links(self, predicate: str) -> DataFrame:
        """Return ``src`` and ``dst`` for the predicate's edges between resources, including duplicates."""
        return (
            self.edges(predicate)
            .where("o_kind = 'iri'")
            .selectExpr("s AS src", "o AS dst")
        )

    def subjects(self, predicate: str, resource: str) -> DataFrame:
        """Return the distinct subjects ``s`` linked to ``resource`` by ``predicate``."""
        return (
            self.edges(predicate)
            .where(self._equals("o", resource))
            .select("s")
            .distinct()
        )

    def texts(self, predicate: str, lang: str | None = None) -> DataFrame:
        """Return ``s`` and ``o`` for the predicate's literals, including duplicates. Filter by ``lang`` if given."""
        literals_df = self.edges(predicate).where("o_kind = 'literal'")
        return (
            literals_df if lang is None else literals_df.where(col("o_lang") == lang)
        ).select("s", "o")

    def numbers(self, predicate: str) -> DataFrame:
        """Return ``s``, ``number`` and its ``exact`` sort key for each edge. Non-numeric objects yield nulls."""
        term = expr(_TERM_SQL_BY_POSITION["o"])
        return (
            self.edges(predicate)
            .select("s", number(term), numeric_sort_key(_numeric_literal_value(term)))
            .toDF("s", "number", "exact")
        )

    def match(self, *parts: QueryPart) -> DataFrame:
        """Return all solutions, with one term column per variable.

        Patterns with the same constant subject are joined on it. Disconnected parts would require a cross join
        and are rejected: match them separately and aggregate each side.
        """
        solutions_df, terms = self._variables(parts)
        return solutions_df.select(*[term.alias(name) for name, term in terms.items()])

    def select(self, variables: Sequence[str] | None, *parts: QueryPart) -> DataFrame:
        """Return the distinct string values of ``variables`` across all solutions. ``None`` selects all variables."""
        solutions_df, terms = self._variables(parts)
        names = list(variables or terms)
        if unbound_vars := set(names) - set(terms):
            raise ValueError(
                f"Cannot select {sorted(unbound_vars)}, which no pattern binds"
            )
        value_cols = [
            terms[name]["value"].alias(f"text{position}")
            for position, name in enumerate(names)
        ]
        return solutions_df.select(value_cols).distinct().toDF(*names)

    def ask(self, *parts: QueryPart) -> DataFrame:
        """Return a single row whose ``holds`` column indicates whether any solution exists."""
        return self.match(*parts).agg((count("*") > 0).alias("holds"))

    def _variables(
        self, parts: Sequence[QueryPart]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the solutions and a mapping of each variable to its term column, in order of first appearance."""
        aliases = _ColumnAliases()
        solutions, deferred_filters = self._solve(parts, aliases)
        _validate_filter_variables(deferred_filters, solutions.bound)
        return solutions.rows, {
            name[1:]: col(column)
            for name, column in aliases.items()
            if _is_variable(name)
        }

    def _solve(
        self, parts: Sequence[QueryPart], aliases: _ColumnAliases
    ) -> tuple[_Solutions, list[Filter]]:
        """Evaluate a group bottom-up. Return its solutions and any filters that depend on outer variables."""
        join_parts = [part for part in parts if not isinstance(part, Filter)]
        if not join_parts or isinstance(join_parts[0], OptionalGroup):
            raise ValueError("A group must start with a pattern")

        solutions, pending_scans, pending_optionals = (
            self._scan(join_parts[0], aliases),
            [],
            [],
        )
        for part in join_parts[1:]:
            if isinstance(part, OptionalGroup):
                pending_optionals.append(self._solve(part.parts, aliases))
            else:
                pending_scans.append(self._scan(part, aliases))
            # Defer a pattern, and any later optional groups, until it shares a variable with the joined patterns.
            while joinable_scans := [
                scan for scan in pending_scans if scan.bound & solutions.bound
            ]:
                solutions = solutions.join(joinable_scans[0], aliases)
                pending_scans.remove(joinable_scans[0])
            while pending_optionals and not pending_scans:
                solutions = solutions.extend(*pending_optionals.pop(0), aliases)
        if pending_scans:
            raise ValueError(
                "Each part must share a variable or its subject with another part of its group"
            )

        deferred_filters = []
        for part in parts:
            if isinstance(part, Filter) and solutions.bound.issuperset(part.variables):
                solutions = solutions.where(part, aliases)
            elif isinstance(part, Filter):
                deferred_filters.append(part)
        return solutions, deferred_filters

    def _scan(self, pattern: TriplePattern, aliases: _ColumnAliases) -> _Solutions:
        """Evaluate a single pattern. Constants are compared with flat columns to allow predicate pushdown."""
        df, bindings = self.triples, {}
        for column, place in zip("spo", pattern, strict=True):
            if place is ANY:
                continue
            if not _is_variable(place):
                df = df.where(self._equals(column, place))
                if column == "s":
                    bindings[self.iri(place)] = column
            elif place in bindings:
                df = df.where(
                    f"{_TERM_SQL_BY_POSITION[bindings[place]]} = {_TERM_SQL_BY_POSITION[column]}"
                )
            else:
                bindings[place] = column

        if not self.deduplicated or ANY in pattern:
            non_object_cols = [column for column in bindings.values() if column != "o"]
            df = df.select(
                *non_object_cols, *(_OBJECT_COLUMNS if "o" in bindings.values() else ())
            ).distinct()
        df = df.select(
            *[
                expr(_TERM_SQL_BY_POSITION[column]).alias(aliases[name])
                for name, column in bindings.items()
            ]
        )
        return _Solutions(df, df, frozenset(bindings), frozenset(bindings))

    def _equals(self, column: str, constant: str | Literal) -> Column:
        if isinstance(constant, Literal):
            if column != "o":
                raise ValueError("Only an object can be a literal")
            expected_values = zip(
                _OBJECT_COLUMNS,
                (constant.value, "literal", constant.lang, constant.datatype),
            )
        elif column == "o":
            expected_values = [("o", self.iri(constant)), ("o_kind", "iri")]
        else:
            expected_values = [(column, self.iri(constant))]
        return reduce(
            operator.and_, [col(name) == value for name, value in expected_values]
        )
