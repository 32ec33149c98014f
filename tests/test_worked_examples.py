"""Check queries against hand-computed results, using data directories with only the tables each query needs.

All people, bands and places are fictional.
"""

from datetime import date
from decimal import Decimal

import pytest

from polyloom.jobs.graph.store import PREFIXES
from polyloom.jobs.registry import get_all_queries
from tests.support import collect_sorted, write_selected_tables


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_query(name, *columns, **tables):
        return collect_sorted(
            get_all_queries()[name](
                spark,
                write_selected_tables(tmp_path_factory.mktemp("worked"), **tables),
            ),
            *columns,
        )

    return run_query


def day(offset):
    return date.fromordinal(date(2000, 1, 1).toordinal() + offset)


def make_party(kind, key, **attributes):
    return {"kind": kind, "party_key": key, **attributes}


def make_album(
    pair,
    performer="Owls",
    released=date(2000, 1, 1),
    publisher="Elm",
    manager=1,
    change_no=0,
):
    return (
        pair,
        performer,
        "V",
        f"Title {pair}",
        released,
        publisher,
        manager,
        change_no,
    )


def make_triple(s, p, o, lang=None, datatype=""):
    def expand_iri(prefixed_name):
        prefix, _, local_name = prefixed_name.partition(":")
        return PREFIXES[prefix] + local_name

    is_literal = lang is not None or datatype
    return (
        expand_iri(s),
        expand_iri(p),
        o if is_literal else expand_iri(o),
        "literal" if is_literal else "iri",
        lang or "",
        datatype,
    )


def test_release_context(run):
    albums = [
        make_album("a", released=date(1987, 12, 18)),
        make_album("b", released=date(1988, 2, 15)),
        make_album("c", released=date(1988, 2, 15), manager=2),
        make_album("c", released=date(1950, 1, 1), change_no=-1),
    ]
    peer_count_cols = (
        "albums_same_year_same_publisher_excl",
        "albums_same_year_same_manager_incl",
    )
    assert run(
        "album_release_context",
        "pair",
        "months_since_prev_album",
        *peer_count_cols,
        albums=albums,
    ) == [
        ("a", None, 0, 1),
        ("b", 2, 1, 1),
        ("c", 0, 1, 1),
    ]


def test_manager_shares(run):
    albums = [
        make_album("a"),
        make_album("b"),
        make_album("c", publisher="Oak"),
        make_album("d", publisher="Oak", manager=2),
    ]
    assert run("manager_publisher_shares", albums=albums) == [
        (1, "Elm", 2, 3, 2, Decimal("66.67"), Decimal("100")),
        (1, "Oak", 1, 3, 2, Decimal("33.33"), Decimal("50")),
        (2, "Oak", 1, 1, 2, Decimal("100"), Decimal("50")),
    ]
    shares = run(
        "album_manager_year_share",
        "pair",
        "pct_year_albums_by_this_manager",
        albums=albums,
    )
    assert shares == [("a", 75), ("b", 75), ("c", 75), ("d", 25)]


def test_album_only_managers_are_grouped_by_full_name(run):
    shared_name = {"name": "Ann", "surname": "Rey"}
    parties = [
        make_party("manager", str(n), mobile=n, **shared_name) for n in (1, 2, 3)
    ]
    parties += [
        make_party("manager", "4", mobile=4, name="Bo"),
        make_party("manager", "5", mobile=5, name="No albums"),
    ]
    albums = [
        make_album("a"),
        make_album("b"),
        make_album("b", "Larks", manager=2),
        make_album("c", manager=2),
        make_album("z", manager=3),
    ]
    albums.append(make_album(None, None, manager=4))
    assert run(
        "album_only_managers",
        parties=parties,
        albums=albums,
        concerts=[{"tour_manager": 3}],
    ) == [
        ("Ann  Rey", 2, 3, 0, 0),
        ("Bo  ", 0, 0, 0, 0),
    ]


def test_band_age_is_mean_member_age_across_concerts(run):
    parties = [
        make_party("performer", "Owls", nationality="X"),
        make_party("client", "c", birthdate=day(-1000)),
    ]
    parties += [
        make_party("musician", "m", birthdate=day(0)),
        make_party("musician", "n", birthdate=day(40)),
    ]
    actual = run(
        "performers_younger_than_audience",
        parties=parties,
        concerts=[
            {"performer": "Owls", "concert_date": day(offset)} for offset in (100, 200)
        ],
        involvement=[
            ("Owls", "m", "bass", day(0), None),
            ("Owls", "n", "drums", day(100), day(200)),
        ],
        attendances=[
            {
                "ticket_id": 1,
                "client": "c",
                "performer": "Owls",
                "concert_date": day(100),
            }
        ],
    )
    assert actual == [
        (
            "Owls",
            "X",
            pytest.approx((100 + 60 + 200) / 3 / 365.2422),
            pytest.approx(1100 / 365.2422),
        )
    ]


def test_songwriter_charts(run):
    songs = [
        ("One", "m", "n"),
        ("One", "m", "m"),
        ("Two", "m", None),
        ("Three", "o", "x"),
        ("Unplayed", "n", None),
    ]
    setlists_by_year = {2000: ["One", "Two", "Three", "One"], 2001: ["Three"]}
    writer_by_title = {title: writer for title, writer, _ in songs}
    tables = {
        "parties": [make_party("musician", key) for key in "mno"],
        "tracks": [dict(zip(("title", "writer", "cowriter"), song)) for song in songs],
        "concerts": [
            {
                "concert_date": date(year, 6, 1),
                "performances": [(title, writer_by_title[title]) for title in titles],
            }
            for year, titles in setlists_by_year.items()
        ],
    }
    assert run("top_songwriters", **tables) == [("m", 2), ("n", 1), ("o", 1)]
    expected_chart = [
        (2000, "m", 2, 1),
        (2000, "n", 1, 2),
        (2000, "o", 1, 2),
        (2001, "o", 1, 1),
    ]
    assert run("yearly_songwriter_chart", **tables) == expected_chart


def test_reference_audit_counts_rows_and_distinct_missing_keys(run):
    tickets = [
        (1, "c", "Owls", day(1), None),
        (2, "C", "Owls", day(2), None),
        (3, None, "Owls", None, None),
    ]
    assert run(
        "music_reference_audit",
        parties=[
            make_party("performer", "Owls"),
            make_party("client", "c"),
            make_party("manager", "x", mobile=1),
        ],
        albums=[
            make_album("a"),
            make_album("b", "Larks", manager=2),
            make_album("b", "Larks", manager=None),
        ],
        tracks=[{"pair": "b", "studio": "Owls"}, {"pair": ""}],
        involvement=[],
        concerts=[{"performer": "Owls", "concert_date": day(1)}] * 2,
        attendances=tickets,
    ) == [
        ("albums.manager", 2, 1, 1),
        ("albums.performer", 3, 2, 1),
        ("attendances.client", 2, 1, 1),
        ("attendances.concert", 2, 1, 1),
        ("concerts.manager", 0, 0, 0),
        ("concerts.performer", 2, 0, 0),
        ("involvement.band", 0, 0, 0),
        ("involvement.musician", 0, 0, 0),
        ("tracks.pair", 2, 1, 1),
        ("tracks.studio", 1, 1, 1),
    ]


def test_max_ticket_count_considers_only_loyal_clients(run):
    client_performer_pairs = [
        ("a", "Owls"),
        ("a", None),
        ("b", "Larks"),
        ("b", "Larks"),
        ("c", "Owls"),
        *zip("ddd", ("Owls", "X", "X")),
    ]
    tickets = [
        (ticket_id, client, performer, None, None)
        for ticket_id, (client, performer) in enumerate(client_performer_pairs)
    ]
    assert run("top_loyal_clients", attendances=tickets) == [
        ("a", "Owls", 2),
        ("b", "Larks", 2),
    ]


def test_florist_costs_and_deletes(run):
    tables = {
        "flowers": [
            ("rose", "r", Decimal(cost), "P", "iris") for cost in ("1.00", "2.50")
        ]
        + [("iris", "i", Decimal(9), "V", None)],
        "bouquets": [
            ("A", "Old", None, date(2019, 1, 1), Decimal(10)),
            ("B", "New", None, None, Decimal("2.51")),
        ],
        "bunches": [
            ("A", "rose", Decimal(2)),
            ("A", "rose", Decimal(2)),
            ("B", "rose", Decimal(1)),
        ],
    }
    assert run("underpriced_bouquets", **tables) == [("A", "Old", 10, 10)]
    bouquets = tables.pop("bouquets")
    assert run(
        "bouquet_delete_cascade", bouquets=bouquets, bunches=tables["bunches"]
    ) == [("B", "rose", 1)]
    assert (
        run("flower_delete_set_null", "nombre_flor", "flor_sustituta", **tables)
        == [("rose", None)] * 2
    )
    assert run("flower_delete_restrict", **tables) == [
        ("P", 1, 1, 3, True),
        ("V", 1, 0, 0, False),
    ]


def test_profile_coverage(run):
    triples = [
        make_triple(f"res:{name}", "voc:subject", "cat:Poets")
        for name in ("Ann", "Ann", "Bo", "Cy")
    ]
    triples += [
        make_triple(f"res:{name}", "voc:label", name, "en")
        for name in ("Ann", "Bo", "Ely", "Rye", "Land")
    ]
    triples += [
        make_triple("res:Cy", "voc:label", "Ciro", "es"),
        make_triple("res:Ann", "ont:abstract", "A poet.", "en"),
        make_triple("res:Ann", "ont:birthDate", "1900", ""),
        make_triple("res:Ann", "ont:birthPlace", "res:Ely"),
        make_triple("res:Bo", "ont:birthPlace", "res:Rye"),
        make_triple("res:Ely", "ont:country", "res:Land"),
    ]
    assert run("profile_coverage", triples=triples) == [
        (PREFIXES["cat"] + "Poets", 3, 2, 1, 1, 1, 1, Decimal("66.67"))
    ]


@pytest.mark.parametrize(
    ("own", "other", "holds"),
    [
        ("9", "1e1", True),
        ("10.0", "1e1", False),
        ("9007199254740992", "9007199254740993", True),
        ("few", "5", False),
    ],
)
def test_populations_compare_by_exact_value(run, own, other, holds):
    populations = {"res:Tarsuno": own, "res:New_Okkel": other}
    triples = [
        make_triple(place, "ont:populationTotal", text, datatype="xsd:decimal")
        for place, text in populations.items()
    ]
    assert run("ask_smaller_population", triples=triples) == [(holds,)]


def test_expression_history(run):
    response_body = """{"laureates": [
        {"id": "1", "familyName": {"en": "Rey\\t"}, "birth": {"date": "1901-00-00"}, "death": {"date": "1899"}},
        {"id": "2", "givenName": {"en": "Bo"}, "birth": {"date": "c. 1900"}, "death": {"date": "1980-01-01"}}]}"""
    assert run(
        "expression_history_replay", laureate_pages=[(1, None, response_body)]
    ) == [
        ("1", None, "Rey", "Rey\t", "1901-00-00", 1901, "1899", -2),
        ("2", "Bo", "Bo", None, "c. 1900", None, "1980-01-01", None),
    ]
