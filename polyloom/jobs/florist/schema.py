"""Table schemas and constraints for the florist catalogue."""

from pyspark.sql.types import DateType, DecimalType, VarcharType

from polyloom.operators.constraints import Field, ForeignKey, OnDelete, TableRules

# Spring, summer, autumn and winter, by their Spanish initials.
SEASONS = ("P", "V", "O", "I")

FLOWERS = TableRules(
    "flowers",
    fields=[
        Field("nombre_flor", VarcharType(20)),
        Field("nombre_cientifico", VarcharType(30)),
        Field("coste_unitario", DecimalType(4, 2), check="coste_unitario >= 0"),
        Field("temporada", VarcharType(1), check=f"temporada IN {SEASONS}"),
        Field(
            "flor_sustituta",
            VarcharType(20),
            required=False,
            check="flor_sustituta <> nombre_flor",
        ),
    ],
    keys={"flowers_pk": ["nombre_flor"]},
)

BOUQUETS = TableRules(
    "bouquets",
    fields=[
        Field("referencia", VarcharType(12)),
        Field("nombre_ramo", VarcharType(40)),
        Field("disponible_desde", DateType()),
        Field(
            "disponible_hasta",
            DateType(),
            check="disponible_desde < disponible_hasta AND year(disponible_desde) = year(disponible_hasta)",
        ),
        Field("precio", DecimalType(5, 2), check="precio >= 0"),
    ],
    keys={"bouquets_pk": ["referencia"], "bouquets_name": ["nombre_ramo"]},
)

BUNCHES = TableRules(
    "bunches",
    fields=[
        Field("ramo", VarcharType(12)),
        Field("flor", VarcharType(20)),
        Field("unidades", DecimalType(6, 3), check="unidades >= 1"),
    ],
    keys={"bunches_pk": ["ramo", "flor"]},
)

CATALOGUE = [FLOWERS, BOUQUETS, BUNCHES]
TABLE_NAMES = [rules.name for rules in CATALOGUE]

FOREIGN_KEYS = [
    ForeignKey(
        "flowers", ["flor_sustituta"], "flowers", ["nombre_flor"], OnDelete.SET_NULL
    ),
    ForeignKey("bunches", ["ramo"], "bouquets", ["referencia"], OnDelete.CASCADE),
    ForeignKey("bunches", ["flor"], "flowers", ["nombre_flor"], OnDelete.RESTRICT),
]
