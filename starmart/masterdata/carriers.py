"""Resolve carrier name variants to one canonical name per carrier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.carriers import core_name, leading_number
from starmart.operators.joins import lookup
from starmart.operators.versions import get_weighted_mode
from starmart.plans.warehouse.members import UNKNOWN_CARRIER
from starmart.sources.scratch import materialize

_UNKNOWN_CORE_NAMES_SQL = "'', 'nao informado'"
# A carrier ID is treated as a typo if the same name occurs more than this many times as often with another ID.
_TYPO_RATIO = 3


def resolve_carrier_spellings(deliveries: DataFrame) -> DataFrame:
    """Return each distinct `transportadora` with its `deliveries` count and resolved carrier ID and name.

    Spellings with the same core name resolve to that name's most frequent ID, unless they occur often enough with
    an ID of their own. This fills in missing IDs, corrects mistyped ones and keeps a renamed carrier together, while
    a single bad row can never merge two carriers. A name that never has an ID is a separate carrier, unless it starts
    with a name that is at least as frequent, in which case the remainder is treated as a note. Each carrier is named
    after its most frequent spelling; blank names map to the unknown member.
    """
    spelling_counts = (
        deliveries.select("transportadora").dropna().groupBy("transportadora").count()
    )
    parsed_cols = {
        "core": core_name("transportadora"),
        "number": leading_number("transportadora"),
    }
    spellings = materialize(
        _strip_trailing_notes(
            materialize(spelling_counts.withColumns(parsed_cols), "spellings")
        ),
        "spellings",
    )
    with_ids = spellings.filter("core != '' AND number IS NOT NULL")
    id_counts = with_ids.groupBy("core", "number").agg(F.sum("count").alias("uses"))
    most_frequent_ids = id_counts.groupBy("core").agg(
        F.expr("min_by(struct(number, uses), struct(-uses, number)) AS usual")
    )
    with_id_stats = lookup(
        lookup(spellings, most_frequent_ids, "core", "left"),
        id_counts,
        ["core", "number"],
        "left",
    )
    resolved_id_sql = (
        f"if(number IS NULL OR uses * {_TYPO_RATIO} < usual.uses, usual.number, number)"
    )
    resolved = with_id_stats.withColumn("number", F.expr(resolved_id_sql))
    with_carrier_key = resolved.selectExpr(
        "*",
        f"coalesce('#' || number, if(core IN ({_UNKNOWN_CORE_NAMES_SQL}), '', core)) AS carrier",
        "trim(transportadora) AS spelling",
    )
    canonical_names = get_weighted_mode(
        with_carrier_key, "carrier", "spelling", weight="count"
    ).toDF("carrier", "name")
    return lookup(with_carrier_key, canonical_names, "carrier").selectExpr(
        "transportadora",
        "count AS deliveries",
        "number AS id_transportadora",
        f"if(carrier = '', '{UNKNOWN_CARRIER}', name) AS nome_transportadora",
    )


def _strip_trailing_notes(spellings: DataFrame) -> DataFrame:
    """Truncate each core name that never has an ID to a prefix that is itself a core name and at least as frequent.

    Prefers the longest such prefix with an ID, and falls back to the most frequent one.
    """
    core_stats = spellings.groupBy("core").agg(
        F.sum("count").alias("uses"), F.expr("count(number) > 0 AS numbered")
    )
    prefix_lengths = core_stats.filter("NOT numbered").withColumn(
        "words", F.expr("explode(sequence(1, size(split(core, ' '))))")
    )
    prefix_sql = "substring_index(core, ' ', words) AS core"
    prefixes = prefix_lengths.selectExpr(
        "core AS whole", "uses AS own_uses", prefix_sql, "words"
    )
    best_prefix = F.expr(
        "max_by(core, struct(if(numbered, words, 0), uses, -words)) AS name"
    )
    replacements = (
        lookup(prefixes, core_stats, "core")
        .filter("uses >= own_uses")
        .groupBy(F.col("whole").alias("core"))
        .agg(best_prefix)
    )
    return (
        lookup(spellings, replacements, "core", "left")
        .withColumn("core", F.coalesce("name", "core"))
        .drop("name")
    )
