"""Action lists of insight documents: ``[{action_type, value}]`` with values as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ACTIONS_SCHEMA = "array<struct<action_type: string, value: string>>"

LINK_CLICK = "link_click"
MOBILE_APP_INSTALL = "mobile_app_install"

# An optional sign and digits with an optional fraction; anything else counts as 0.
NUMERIC_TEXT = r"\A[+-]?[0-9]+([.][0-9]+)?\z"


def action_count(value: Column) -> Column:
    """Integer value of an action count: truncated toward zero, 0 for any non-numeric text."""
    whole = F.regexp_extract(value, r"\A[+-]?[0-9]+", 0)
    return F.when(value.rlike(NUMERIC_TEXT), F.coalesce(whole.try_cast("bigint"), F.lit(0))).otherwise(
        F.lit(0).cast("bigint")
    )


def action_map(actions: Column) -> Column:
    """Map of action type to count, the last occurrence of a type winning; null or [] gives {}.

    Earlier duplicates are filtered out first, because ``map_from_entries`` rejects repeated keys. Few lists have any,
    so only those are compared action by action.
    """
    arr = F.coalesce(actions, F.array().cast(ACTIONS_SCHEMA))
    typed = F.filter(arr, lambda a: a["action_type"].isNotNull())
    last_only = F.filter(
        typed,
        lambda a, i: ~F.exists(
            F.slice(typed, i + 2, F.greatest(F.size(typed), F.lit(1))),
            lambda b: b["action_type"] == a["action_type"],
        ),
    )
    types = F.transform(typed, lambda a: a["action_type"])
    return F.map_from_entries(
        F.transform(
            F.when(F.size(F.array_distinct(types)) < F.size(types), last_only).otherwise(typed),
            lambda a: F.struct(a["action_type"].alias("key"), action_count(a["value"]).alias("value")),
        )
    ).cast("map<string,bigint>")


def first_action_value(actions: Column, action_type: str) -> Column:
    """Count of the first action of ``action_type``; null when there is none."""
    first = F.get(F.filter(actions, lambda a: a["action_type"] == F.lit(action_type)), 0)
    return F.when(first.isNotNull(), action_count(first["value"]))


def map_count(action: Column, action_type: str) -> Column:
    """Count of ``action_type`` in an action map, 0 when absent."""
    return F.coalesce(F.try_element_at(action, F.lit(action_type)), F.lit(0).cast("bigint"))
