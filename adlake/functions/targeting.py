"""Canonical targeting specs.

A spec is a set of clauses; a clause maps clause fields to value sets. Clauses are the elements of
``targeting.flexible_spec`` plus one single-field clause per clause field present at the top level. Order
and repeats are ignored at both levels, ``{id, name}`` items compare on both, an empty list differs from
an absent field, and other targeting keys (ages, geography) are ignored.

Each clause is rendered with its value sets sorted and deduplicated, as JSON in a fixed field order; the
spec key is the JSON array of the sorted, deduplicated clause texts. The spec id is derived from the key's
SHA-256, so equal specs get equal ids on any executor, in any batch, without a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clause fields holding integer lists.
INTEGER_FIELDS = ["college_years", "education_statuses", "interested_in", "relationship_statuses"]

# Clause fields holding lists of {id, name} items.
ITEM_FIELDS = [
    "behaviors",
    "connections",
    "custom_audiences",
    "education_majors",
    "education_schools",
    "ethnic_affinity",
    "family_statuses",
    "friends_of_connections",
    "generation",
    "home_ownership",
    "home_type",
    "home_value",
    "household_composition",
    "income",
    "industries",
    "interests",
    "life_events",
    "moms",
    "net_worth",
    "office_type",
    "politics",
    "user_adclusters",
    "work_employers",
    "work_positions",
]

CLAUSE_FIELDS = INTEGER_FIELDS + ITEM_FIELDS


def _field_type(field: str) -> str:
    # Integer lists are read as text so that a quoted number cannot null the whole document.
    return "array<string>" if field in INTEGER_FIELDS else "array<struct<id: string, name: string>>"


CLAUSE_SCHEMA = "struct<" + ", ".join(f"{f}: {_field_type(f)}" for f in CLAUSE_FIELDS) + ">"
TARGETING_SCHEMA = (
    "struct<" + ", ".join(f"{f}: {_field_type(f)}" for f in CLAUSE_FIELDS) + f", flexible_spec: array<{CLAUSE_SCHEMA}>>"
)


def _canonical_set(values: Column) -> Column:
    return F.array_sort(F.array_distinct(values))


def _clause_text(clause: Column) -> Column:
    return F.to_json(F.struct(*[_canonical_set(clause[f]).alias(f) for f in CLAUSE_FIELDS]))


def targeting_clauses(targeting: Column) -> Column:
    """Sorted, distinct canonical clause texts of a parsed targeting struct (empty when none)."""
    flex = F.transform(
        F.filter(F.coalesce(targeting["flexible_spec"], F.array().cast(f"array<{CLAUSE_SCHEMA}>")), lambda c: c.isNotNull()),
        _clause_text,
    )
    lifted = F.array_compact(
        F.array(
            *[
                F.when(
                    targeting[f].isNotNull(),
                    F.to_json(F.struct(_canonical_set(targeting[f]).alias(f))),
                )
                for f in CLAUSE_FIELDS
            ]
        )
    )
    return F.array_sort(F.array_distinct(F.concat(flex, lifted)))


def spec_key(clauses: Column) -> Column:
    """JSON array of the clause objects; null when there is no clause."""
    return F.when(F.size(clauses) > 0, F.concat(F.lit("["), F.array_join(clauses, ","), F.lit("]")))


def spec_id(key: Column) -> Column:
    """64-bit id of a spec key: the first 15 hex digits of its SHA-256."""
    return F.conv(F.substring(F.sha2(key, 256), 1, 15), 16, 10).cast("bigint")
