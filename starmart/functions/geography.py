"""Mapping of Brazilian states to regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import to_sql_list

# State codes for each of the five regions, and the fallback label for any other value.
REGION_STATES = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}
NOT_STATED = "Não informado"


def state_region(state: str) -> Column:
    """Return the region for an uppercase state code."""
    cases = [
        f"WHEN {state} IN ({to_sql_list(codes)}) THEN '{region}'"
        for region, codes in REGION_STATES.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE '{NOT_STATED}' END")
