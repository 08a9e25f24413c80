"""Text rules shared by the jobs, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sentinel the postal list uses for an unassigned borough or name.
NOT_ASSIGNED = "Not assigned"

# Substrings that mark a restaurant and a direct competitor.
RESTAURANT = "Restaurant"
COMPETITOR = "Thai Restaurant"

# White space trimmed from keys: ASCII white space and the no-break spaces.
_EDGE_SPACE = r"^[\s\u00a0\u2007\u202f]+|[\s\u00a0\u2007\u202f]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c: Column | str, text: str, regex: bool = False) -> Column:
    """Case-sensitive test for a literal substring, or for a match of a regular
    expression anywhere in the text; null never matches (false)."""
    found = F.regexp_like(_col(c), F.lit(text)) if regex else F.instr(_col(c), text) > 0
    return F.coalesce(found, F.lit(False))


def trim_space(c: Column | str) -> Column:
    """Strip leading and trailing white space, including no-break spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalise_postcode(c: Column | str) -> Column:
    """Postcode key: trimmed and upper-cased."""
    return F.upper(trim_space(c))


def address_key(c: Column | str) -> Column:
    """Gazetteer key: trimmed and lower-cased; inner spaces are kept."""
    return F.lower(trim_space(c))


def first_category_name(categories: Column | str) -> Column:
    """Name of the first element of a category list; null for a null or
    empty list (``get`` is null-safe where ``[0]`` raises in ANSI mode)."""
    return F.get(_col(categories), 0).getField("name")


def ordinal_suffix(n: Column | str) -> Column:
    """English ordinal suffix: st, nd, rd for numbers ending in 1, 2, 3 except
    those ending in 11, 12, 13; th otherwise."""
    n = _col(n)
    last_two = F.pmod(n, F.lit(100))
    last = F.pmod(n, F.lit(10))
    return (
        F.when(last_two.between(11, 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def ordinal_label(rank: Column | str, noun: str = "Most Common Venue") -> Column:
    """'<rank><suffix> <noun>', for example '21st Most Common Venue'."""
    rank = _col(rank)
    return F.concat(rank.cast("string"), ordinal_suffix(rank), F.lit(" " + noun))
