"""Tests for duplicate customer detection and carrier name resolution, using synthetic names."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from starmart.masterdata.carriers import resolve_carrier_spellings
from starmart.masterdata.duplicates import find_duplicate_groups, find_duplicate_pairs
from starmart.plans.warehouse.star import DerivedStar
from tests.support import rows


def is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.fixture(scope="module")
def crowd(feeds):
    """Return a star schema of synthetic customers and their duplicate pairs, computed by brute force.

    Names are short and drawn from a tiny alphabet, and most customers share one birth date.
    """
    rng = random.Random(5)
    customers = [
        (
            customer_id,
            "".join(rng.choices("AÉ😀B", k=rng.randint(0, 6))),
            rng.choice(["01/01/1900"] * 8 + ["02/01/1900", None]),
            rng.choice(["1", "1", "1", "2", "7", None]),
        )
        for customer_id in range(250)
    ]
    matches = []
    for (id_a, name_a, birth_date_a, city_a), (
        id_b,
        name_b,
        birth_date_b,
        city_b,
    ) in combinations(customers, 2):
        if name_a and name_b and birth_date_a and birth_date_a == birth_date_b:
            if name_a == name_b:
                matches.append((id_a, id_b, "same_name"))
            elif (
                city_a == city_b
                and city_a in ("1", "2")
                and is_one_edit_apart(name_a, name_b)
            ):
                matches.append((id_a, id_b, "one_edit"))
    customer_rows = [
        (str(customer_id), name, birth_date, None, city)
        for customer_id, name, birth_date, city in customers
    ]
    return (
        DerivedStar(feeds(clientes=customer_rows, cidades=["1;A;SP", "2;B;SP"])),
        matches,
    )


def test_duplicate_pairs_match_brute_force(crowd):
    star, matches = crowd
    assert rows(find_duplicate_pairs(star)) == matches


def test_duplicate_groups_are_connected_components_of_matches(crowd):
    star, matches = crowd
    groups = {customer_id: {customer_id} for customer_id in range(250)}
    for id_a, id_b, _ in matches:
        merged_group = groups[id_a] | groups[id_b]
        groups |= dict.fromkeys(merged_group, merged_group)
    assert rows(find_duplicate_groups(star)) == [
        (customer_id, min(group), len(group)) for customer_id, group in groups.items()
    ]


def test_carrier_spellings_resolve_to_the_most_frequent_variant(table):
    north = (101, "101 Norte Logística")
    south = (202, "202 Sul")
    own_fleet = (None, "frota")
    unknown = (None, "NÃO INFORMADO")
    expected = {
        "101 Norte Logística": north,
        " 101 NORTE LOGÍSTICA Ltda\t": north,
        "norte logistica - obs: ligar antes": north,
        "101 Norte Integrada": north,
        "202 Norte Logística": north,
        "101": north,
        "202 Sul": south,
        "Sul S.A.": south,
        "frota": own_fleet,
        "FROTA ": own_fleet,
        "  ": unknown,
        "Não informado": unknown,
    }
    raw_names = [*expected, None] + ["101 Norte Logística", "202 Sul", "frota"] * 3
    resolved_df = resolve_carrier_spellings(
        table("transportadora string", [[name] for name in raw_names])
    )
    assert {
        spelling: (number, name) for spelling, _, number, name in resolved_df.collect()
    } == expected


def test_carriers_match_on_full_name_and_frequent_numbers_are_preserved(table):
    expected = {
        "101 Expresso - Norte": (50, 101),
        "202 Expresso - Sul": (40, 202),
        "Expresso - Sul - portaria 2": (1, 202),
        "303 - Veloz": (2, 303),
        "Veloz": (1, 303),
        "Veloz do Vale": (30, None),
        "404 Correio": (50, 404),
        "505 Correio": (40, 505),
        "550 Correio": (1, 404),
    }
    input_rows = [[name] for name, (count, _) in expected.items() for _ in range(count)]
    resolved_df = resolve_carrier_spellings(table("transportadora string", input_rows))
    assert {
        spelling: (count, number)
        for spelling, count, number, _ in resolved_df.collect()
    } == expected
