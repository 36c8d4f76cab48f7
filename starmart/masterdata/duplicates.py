"""Detect customer ids that probably belong to the same person.

Two customers with the same birth date match if their names are equal, or if they live in the same known city and
their names have an edit distance of 1. There is no all-pairs name comparison, so the cost stays linear even when a
third of all customers share a placeholder birth date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graphs import connected_components
from starmart.operators.joins import lookup
from starmart.operators.pairs import generate_pairs_in_groups
from starmart.operators.versions import get_weighted_mode
from starmart.plans.warehouse.star import Star
from starmart.sources.scratch import materialize

_NUM_NAME_SEGMENTS = 5


def find_duplicate_pairs(star: Star) -> DataFrame:
    """Return every matching pair of customers, with `id_a` < `id_b` and the `rule` that matched."""
    customers = _assign_exact_match_ids(star)
    exact_pairs = generate_pairs_in_groups(customers, "namesake", "id_cliente")
    fuzzy_matches = _find_one_edit_pairs(customers)
    for side in ("low", "high"):
        customer_ids = customers.selectExpr(
            f"namesake AS {side}", "city", f"id_cliente AS {side}_id"
        )
        fuzzy_matches = lookup(customer_ids, fuzzy_matches, [side, "city"])
    fuzzy_pairs = fuzzy_matches.selectExpr(
        "least(low_id, high_id)", "greatest(low_id, high_id)", "'one_edit'"
    )
    return exact_pairs.selectExpr(
        "low AS id_a", "high AS id_b", "'same_name' AS rule"
    ).union(fuzzy_pairs)


def find_duplicate_groups(star: Star) -> DataFrame:
    """Return every customer with the lowest id in their connected component of matches and that component's size.

    Customers with the same name and birth date are already linked, so they enter the graph as a single node.
    """
    customers = _assign_exact_match_ids(star)
    components = connected_components(_find_one_edit_pairs(customers)).toDF(
        "namesake", "root"
    )
    master_ids = lookup(customers, components, "namesake", "left").selectExpr(
        "id_cliente", "coalesce(root, namesake) AS master_id"
    )
    group_sizes = master_ids.groupBy("master_id").agg(F.count("*").alias("group_size"))
    return lookup(master_ids, group_sizes, "master_id").select(
        "id_cliente", "master_id", "group_size"
    )


def build_golden_records(star: Star) -> DataFrame:
    """Build one golden record per group of duplicates, using the most frequent value of each attribute."""
    groups = find_duplicate_groups(star).filter("group_size > 1")
    members = materialize(
        groups.join(_get_customers_with_city(star), "id_cliente"), "duplicates"
    )
    records = members.select("master_id", "group_size").distinct()
    for attribute in ("nome_cliente", "sexo", "data_nascimento", "city"):
        records = records.join(
            get_weighted_mode(members, "master_id", attribute), "master_id", "left"
        )
    return records.withColumnRenamed("city", "id_cidade")


def _get_customers_with_city(star: Star) -> DataFrame:
    """Return the customers with a `city` column, which is null if the city is not in the city dimension."""
    return lookup(
        star.customers,
        star.cities.selectExpr("id_cidade", "id_cidade AS city"),
        "id_cidade",
        "left",
    )


def _assign_exact_match_ids(star: Star) -> DataFrame:
    """Assign each customer a `namesake`: the lowest id with the same name and birth date, defaulting to their own."""
    customers = _get_customers_with_city(star).selectExpr(
        "id_cliente",
        "data_nascimento AS born",
        "nullif(nome_cliente, '') AS name",
        "city",
    )
    groups = customers.groupBy("born", "name").agg(
        F.min("id_cliente").alias("lowest"), F.count("*").alias("ids")
    )
    joined = lookup(customers, groups.filter("ids > 1"), ["born", "name"], "left")
    return materialize(
        joined.selectExpr(
            *customers.columns, "coalesce(lowest, id_cliente) AS namesake"
        ),
        "people",
    )


def _find_one_edit_pairs(customers: DataFrame) -> DataFrame:
    """Return the `namesake` pairs (`low`, `high`) whose names have an edit distance of 1, once per shared `city`.

    Each name is expanded into one deletion variant per character position. Two variants at the same position are
    equal only if the names differ by a substitution there, and a variant equals another full name only if they
    differ by that deletion. Joining on the variants therefore yields only true matches. The join key is a hash of
    the variant, so each pair is verified afterwards.
    """
    names = _filter_candidate_names(
        customers.select("namesake", "born", "city", "name").dropna().distinct()
    )
    positions = names.selectExpr(
        "*", "explode(sequence(1, length(name) + 1)) AS position"
    )

    def hash_variants(df: DataFrame, variant_sql: str) -> DataFrame:
        return df.selectExpr(
            f"xxhash64(born, city, position, {variant_sql}) AS entry",
            "namesake",
            "city",
        )

    deletions = hash_variants(
        positions.filter("position <= length(name)"), "overlay(name, '', position, 1)"
    )
    all_variants = deletions.union(hash_variants(positions, "name")).selectExpr(
        "entry", "namesake AS other"
    )
    matches = deletions.join(all_variants.hint("merge"), "entry").filter(
        "namesake != other"
    )
    pairs = matches.selectExpr(
        "least(namesake, other) AS low", "greatest(namesake, other) AS high", "city"
    ).distinct()
    for side in ("low", "high"):
        side_names = names.selectExpr(
            f"namesake AS {side}",
            "city",
            f"born AS {side}_born",
            f"name AS {side}_name",
        )
        pairs = pairs.join(side_names, [side, "city"])
    return pairs.filter(
        "low_born = high_born AND levenshtein(low_name, high_name) = 1"
    ).select("low", "high", "city")


def _filter_candidate_names(names: DataFrame) -> DataFrame:
    """Filter out names that cannot have a match, using a few hashed blocking keys per name.

    If the shorter name of a match is split into segments, the edit falls in exactly one of them. Both names
    therefore share the prefix before that segment and the suffix after it.
    """
    spans = names.selectExpr(
        "*", "explode(array(length(name), length(name) - 1)) AS span"
    )
    key_exprs = (
        f"""xxhash64(born, city, span, {i}, left(name, int(span * {i} DIV {_NUM_NAME_SEGMENTS})),
                     right(name, int(span - span * {i + 1} DIV {_NUM_NAME_SEGMENTS})))"""
        for i in range(_NUM_NAME_SEGMENTS)
    )
    blocking_keys = spans.selectExpr(
        "namesake", "city", f"explode(array({', '.join(key_exprs)})) AS outline"
    )
    shared_keys = blocking_keys.groupBy("outline").count().filter("count > 1")
    candidates = lookup(blocking_keys, shared_keys, "outline", "left_semi")
    return materialize(
        names.join(candidates, ["namesake", "city"], "left_semi"), "names"
    )
