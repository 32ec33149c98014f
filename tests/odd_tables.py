"""Small input tables sampled from pools of edge-case values. All names and text are synthetic.

The pools are tiny, which produces duplicate rows, key collisions, and many combinations of nulls,
empty strings and boundary dates.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal

from polyloom.jobs.graph.store import PREFIXES

PERFORMERS = ["Ash", "ash", "Ash ", "Élan", "𝄞 Clef", "￮", "", None]
MUSICIANS = ["M1", "M2", "M3", "m1", "𝄞", "￮", "", None]
CLIENTS = [f"c{i}@mail.example" for i in range(25)] + ["C1@MAIL.EXAMPLE", "", None]
MANAGERS = [1, 2, 3, 4, 5, -999_999_999, 1_000_000_000, -(2**63), None]
TITLES = [
    "Red",
    "r_d",
    "50%",
    "a\\b",
    "\\",
    "straße",
    "x" * 50,
    "x" * 51,
    "𝄞" * 50,
    "b%e s_y",
]
TOURS = [
    "RED tour",
    "Rod",
    "50 up",
    "a\\b",
    "ab",
    "STRASSE",
    "blue sky",
    "r\nd",
    "r𝄞d",
    "",
    None,
]
PAIRS = [f"P{i}" for i in range(30)] + ["P1 ", "p1", "P" * 16, "", None]
DAYS = [
    *map(
        date.fromisoformat,
        ["1960-02-29", "2009-12-31", "2010-01-01", "2010-01-31", "2010-02-28"],
    ),
    *map(
        date.fromisoformat,
        ["2010-03-16", "2019-12-31", "2020-01-01", "2025-01-01", "2025-01-02"],
    ),
    date(9999, 12, 31),
    None,
]
FLOWERS = [f"F{i}" for i in range(40)] + ["f1", "F" * 21, "", None]
BOUQUETS = [f"B{i}" for i in range(25)] + ["B" * 13, "", None]
NAMES = [
    *[
        "Zoë Q. Marlow (poet)",
        "MARLOW, Zoe",
        "Zoe Marlow",
        "Zoe Marlov",
        "Þór Æsirß",
        "Thor Aesirss",
    ],
    *[
        "Łukan Nowik",
        "Li Li",
        "Li",
        "Ðan Ø×ka",
        "İlk (a) Bay (b",
        "José Vel",
        "Ana-Lu Rey",
        "123",
        "",
    ],
]
SPECIAL_CHAR_TEXTS = [
    'say "hi", ok',
    "line\nbreak",
    "cr\r\nlf\r",
    " padded\t",
    "back\\",
    "\\N",
    "😀",
    '"',
    "",
]
BIRTH_DATES = [
    "1901-00-00",
    "1901-05-06",
    "1902-05-06",
    "1901",
    "c. 1901",
    "١٩٠١-01-01",
    "",
]
NUMERIC_STRINGS = [
    "9",
    "10",
    "+10",
    "-3",
    "2.5e5",
    "1E400",
    "300000.5",
    "1,000",
    " 7",
    "7\n",
    "NaN",
    "1d",
    "٣",
    "",
]


def _generate_rows(rng: random.Random, count: int, *pools) -> list[tuple]:
    return _with_duplicates(
        rng, [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
    )


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _to_nullable_decimals(*values: str) -> list:
    return [*map(Decimal, values), None]


def _generate_music_tables(rng: random.Random) -> dict:
    key_pools = {
        "performer": PERFORMERS,
        "musician": MUSICIANS,
        "client": CLIENTS,
        "studio": TOURS,
    }
    key_pools["manager"] = [str(i) for i in range(14)]
    addresses = ["Isla 1", "long island", "Ísla", "legıslate", None]
    birth_dates = {"client": [*DAYS[:2], None], "musician": DAYS}
    parties = [
        (
            key,
            kind,
            *[rng.choice(["Al", "", None]) for _ in range(3)],
            rng.choice(MANAGERS),
        )
        + (
            rng.choice([0, 7, None]),
            rng.choice(birth_dates.get(kind, DAYS)),
            "Nowhere",
            rng.choice(addresses),
        )
        for kind, pool in key_pools.items()
        for key in pool[1:-1]
    ]
    songs = [
        None,
        *(
            {"songtitle": t, "songwriter": w}
            for t in ["a", "b", "", None]
            for w in MUSICIANS
        ),
    ]
    set_lists = [None, [], *(rng.choices(songs, k=3) for _ in range(20))]
    studios = ["Veldora Recordings", "VELDORA recordings", "Veldora Recordings ", None]
    album_pools = (
        PAIRS,
        PERFORMERS,
        [*"VVvC ", "VV", None],
        TITLES,
        DAYS,
        [*"AAaB", "B" * 26, ""],
        MANAGERS,
    )
    albums = [(*map(rng.choice, album_pools), i) for i in range(250)]
    albums = [row for row in albums if row[1] != "Élan" or row[3] in TITLES[1:5]]
    albums += [("P0", "Nameless", "V", None, None, None, 1, 250)]
    purchase_times = [
        datetime(2020, 3, 29, 2, 30),
        datetime(2020, 3, 29, 23, 59, 59),
        datetime(2020, 3, 30),
        None,
    ]
    ticket_pools = CLIENTS, PERFORMERS, DAYS, purchase_times
    track_pools = PAIRS, [1, 2, 3, None], ["a", "", None], MUSICIANS, MUSICIANS, studios
    venues = ["Ely"] * 12 + ["ELY", None]
    on_tour = [1, 2, None]
    concert_pools = (
        [*PERFORMERS, "Nameless"],
        DAYS,
        venues,
        on_tour,
        TOURS,
        on_tour,
        set_lists,
    )
    return {
        "parties": parties,
        "albums": _with_duplicates(rng, albums),
        "tracks": _generate_rows(rng, 120, *track_pools, DAYS),
        "involvement": _generate_rows(
            rng, 70, PERFORMERS, MUSICIANS, ["Bass", "Bass", "bass", None], DAYS, DAYS
        ),
        "concerts": _generate_rows(rng, 120, *concert_pools),
        "attendances": _with_duplicates(
            rng, [(i, *map(rng.choice, ticket_pools)) for i in range(70)]
        ),
    }


def _generate_florist_tables(rng: random.Random) -> dict:
    costs = _to_nullable_decimals("0", "1.25", "2", "3", "99.99", "100", "-0.01")
    prices = _to_nullable_decimals("0", "2.50", "20", "999.99", "1000", "-1000")
    units = _to_nullable_decimals("1", "2", "2", "0.999", "999.999", "1000")
    seasons = [*"PVOI" * 4, "p", "PV", "", None]
    latin_names = ["Rosa"] * 8 + ["R" * 31, ""]
    names = [f"Name {i}" for i in range(30)] + ["N" * 41, "", None]
    return {
        "flowers": _generate_rows(
            rng, 60, FLOWERS, latin_names, costs, seasons, FLOWERS + [None] * 30
        ),
        "bouquets": _generate_rows(
            rng, 50, BOUQUETS, names, [*DAYS[1:4], DAYS[2], None], DAYS[3:9], prices
        ),
        "bunches": _generate_rows(rng, 150, BOUQUETS, FLOWERS[10:], units),
    }


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    isbns = ["1", "2", "01", "", "\\N", "#3"]
    words = ["a", " a ", '"a', 'b"', '""', "", "\\N", "\\", "😀", "\t"]
    years = [
        "2000",
        "02000",
        "+2000",
        " 2000",
        "1980",
        "1980.0",
        "-1",
        "2147483648",
        "٢٠٠٠",
        "",
        "\\N",
    ]
    publishers = ["Quillomere", "Quillomere", "quillomere", "Quillomere ", "", "\\N"]
    book_pools = isbns, words, words, years, words
    books = [
        row[: rng.choice([0, 1, 3, 4, 4, 4, 5])]
        for row in _generate_rows(rng, 90, *book_pools)
    ]
    publishing = [
        row[: rng.choice([0, 1, 2, 2, 3])]
        for row in _generate_rows(rng, 40, isbns, publishers, words)
    ]

    countries = ["Spain"] * 3 + ["spain", "G", "T", "", None, 7]
    addresses = [{"Country": country, "City": "Ávila"} for country in countries]
    addresses += [
        '{"Country": "Spain"}',
        "",
        [{"Country": "Spain"}],
        {"country": "Spain"},
        None,
    ]
    ids = [*"abcdefghijklmnop", "A", "", "line:3", 5, {"k": 1}, None]
    orders = [
        json.dumps(
            {"_id": order_id, "Address": address, "Customer": customer, "Items": items}
        )
        for order_id, address, customer, items in _generate_rows(
            rng,
            50,
            ids,
            addresses,
            ["Zoë", True, [1], None],
            [[], [{"Qty": 1}, 2, None], "[1]", {}, None],
        )
    ]
    # Deliberately malformed or unusual lines.
    orders += [
        "",
        " \t",
        " ",
        "null",
        "[]",
        '[{"_id": "q"}]',
        "7",
        "{}",
        ' {"_id": "r"} ',
        '{"_ID": "a"}',
    ]
    orders += [
        '{"_id": "s"} x',
        '{"_id": "t"}{"_id": "u"}',
        '{"_id": "v"},{"_id": "w"}',
        "{'_id': 'x'}",
    ]
    orders += [
        '{"_id": "y", "Address": {"Country": "Spain"',
        '{"_id": ObjectId("z")}',
        '{"_id": "0"}]}',
    ]
    orders += [
        '{_id: "1", Address: {Country: "\\u0053pain"}, Note: "a: b"}',
        '{"Address": "x", "Note": tru}',
    ]

    files = {
        "ebooks.csv": map(",".join, books),
        "epublishing.csv": map(",".join, publishing),
    }
    files |= {"orders.json": orders, "other.txt": ["1,a,b,2000"]}
    lines = [(name, line) for name, content in files.items() for line in content]
    rng.shuffle(lines)
    return [(i, *line) for i, line in enumerate(lines)]


def _generate_laureate_pages(rng: random.Random) -> list[tuple]:
    def make_localized_text(*pool):
        return rng.choice(
            [{"en": rng.choice(pool)}] * 8 + [{"se": "annan"}, "plain", None]
        )

    def make_prize():
        affiliations = [None, [], [{"name": make_localized_text("Lab")}] * 2, [None]]
        return {
            "awardYear": rng.choice(["1950", "0950", "950", "1950 ", "+950", None]),
            "category": make_localized_text(
                "Physics", "Physics", "Chemistry", "physics"
            ),
            "motivation": make_localized_text(*SPECIAL_CHAR_TEXTS),
            "affiliations": rng.choice(affiliations),
        }

    def make_laureate():
        given, _, family = rng.choice(
            [*NAMES, "Zoa Marlowe", "Zo Marlow", "L"]
        ).rpartition(" ")
        return {
            "id": rng.choice([*map(str, range(60)), "01", "", None]),
            "givenName": make_localized_text(given, f"\t{given}"),
            "familyName": make_localized_text(family, f"{family}\n"),
            "birth": rng.choice(
                [
                    {
                        "date": rng.choice(BIRTH_DATES),
                        "place": {"city": make_localized_text("Ely")},
                    },
                    None,
                ]
            ),
            "prizes": rng.choice(
                [[make_prize(), make_prize()]] * 5 + [[None], [], None]
            ),
        }

    bodies = [
        json.dumps({"laureates": [make_laureate() for _ in range(8)]}, indent=n)
        for n in [None, 1] * 6
    ]
    # Deliberately malformed or unusual responses.
    bodies += [
        None,
        "",
        "<html>",
        bodies[0][:-3],
        bodies[1] + "x",
        f"[{bodies[2]}]",
        '{"error": "busy"}',
    ]
    bodies += [
        '{"laureates": []}',
        '{"laureates": {"id": "x"}}',
        '{"Laureates": [{"id": "y"}]}',
    ]
    bodies += [
        json.dumps(
            {"laureates": [7, None, [make_laureate()], '{"id": "z"}', make_laureate()]}
        )
    ]
    rng.shuffle(bodies)
    return [(i, datetime(2024, 1, 1), body) for i, body in enumerate(bodies)]


def _generate_triples(rng: random.Random) -> list[tuple]:
    def make_iris(prefix, *names):
        return [PREFIXES[prefix] + str(name) for name in names]

    def make_links(count, subjects, prefix, predicate, objects):
        kinds = ["iri"] * 6 + ["literal"]
        return _generate_rows(
            rng,
            count,
            subjects,
            make_iris(prefix, predicate),
            objects,
            kinds,
            [""],
            [""],
        )

    def make_literals(count, subjects, prefix, predicate, values, datatypes=("",)):
        kinds = ["literal"] * 9 + ["iri"]
        languages = ["en"] * 6 + ["en-GB", "EN", ""]
        return _generate_rows(
            rng,
            count,
            subjects,
            make_iris(prefix, predicate),
            values,
            kinds,
            languages,
            datatypes,
        )

    people = make_iris("res", *range(20))
    entities = make_iris("ent", *[f"Q{i}" for i in range(6, 24)])
    places = make_iris("res", "Tarsuno", "New_Okkel", "Velmorra", "Ely", "Élan")
    products = make_iris("res", "Zelvamail", "Other")
    authors = make_iris("res", "Orvanta_Labs", "Anon")
    categories = make_iris(
        "cat", *["Laureates_in_Physics"] * 3, *["Laureates_in_Chemistry"] * 2, *"ABC"
    )
    properties = ["P69", "P108", "P512", "P166", "P101"]
    numeric_types = [
        "xsd:integer",
        "xsd:nonNegativeInteger",
        "xsd:decimal",
        "xsd:double",
        "xsd:float",
        "",
    ]
    return [
        *make_links(45, people, "voc", "subject", categories),
        *make_links(10, categories, "voc", "broader", categories),
        *make_links(30, people, "ont", "birthPlace", places),
        *make_links(9, places, "ont", "country", places),
        *make_links(16, products, "ont", "creator", people),
        *make_links(8, products, "ont", "author", authors),
        *make_links(5, products, "voc", "homepage", ["https://zelvamail.example/"]),
        *make_links(
            14,
            products + places[2:3],
            "ont",
            "type",
            make_iris("res", "Webmail", "City", "Member_states"),
        ),
        *make_links(25, people + entities[:3], "voc", "sameAs", entities),
        *make_links(
            30, entities, "claim", "P31", make_iris("ent", "Q5", "Q5", "Q5", "Q4")
        ),
        *make_links(35, entities, "claim", "P737", entities),
        *[
            row
            for name in properties
            for row in make_links(9, entities, "claim", name, entities)
        ],
        *make_literals(75, people + places + entities, "voc", "label", NAMES),
        *make_literals(25, people, "ont", "abstract", SPECIAL_CHAR_TEXTS),
        *make_literals(25, people, "ont", "birthDate", BIRTH_DATES),
        *make_literals(20, entities, "claim", "P569", BIRTH_DATES),
        *make_literals(6, products, "prop", "language", ["Elvish", ""]),
        *make_literals(
            45, places, "ont", "populationTotal", NUMERIC_STRINGS, numeric_types
        ),
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        **_generate_music_tables(rng),
        **_generate_florist_tables(rng),
        "landing_lines": _generate_landing_lines(rng),
        "laureate_pages": _generate_laureate_pages(rng),
        "triples": _generate_triples(rng),
    }
