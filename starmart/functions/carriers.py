"""Carrier name normalization for matching spelling variants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTED_CHARS = "áàâãäéèêëíìîïóòôõöúùûüçñ"
_UNACCENTED_CHARS = "aaaaaeeeeiiiiooooouuuucn"
# Brazilian legal entity suffixes, as they appear after punctuation is replaced with spaces.
_LEGAL_SUFFIXES = ("ltda", "limitada", "sa", "s a", "me", "epp", "eireli", "cia")


def leading_number(name: str) -> Column:
    """Extract a name's numeric prefix, ignoring leading whitespace. Return null if there is none."""
    return F.expr(
        rf"try_cast(nullif(regexp_extract({name}, r'^[\s\p{{Z}}]*([0-9]+)'), '') AS int)"
    )


def core_name(name: str) -> Column:
    """Lowercase a full name and strip its numeric prefix, accents, punctuation and legal suffixes."""
    unaccented = rf"regexp_replace(translate(lower({name}), '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}'), r'\p{{M}}', '')"
    words = rf"trim(regexp_replace({unaccented}, r'[^\p{{L}}\p{{N}}]+', ' '))"
    return F.expr(
        f"regexp_replace({words}, '^[0-9]+ ?|( ({'|'.join(_LEGAL_SUFFIXES)})){{1,3}}$', '')"
    )
