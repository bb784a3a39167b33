"""Finding all that the engagement log and its tables hold about given users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J


def names_user(text: str, users: Sequence[str]) -> Column:
    """Whether the text holds one of the user ids, in any case and anywhere; false for NULL."""
    lower = F.lower(text)
    return F.coalesce(reduce(or_, (lower.contains(u.lower()) for u in users), F.lit(False)), F.lit(False))


def mentions(msgs: DataFrame, users: Sequence[str]) -> DataFrame:
    """Per message (partition, offset): the events it belongs to, and whether it names a user.

    It belongs to the events whose integer id its key, value, ``after`` or ``before`` holds as ``id``.
    """
    value = J.parse("value")
    ids = [J.field(J.parse("key"), "$.id"), *(J.field(value, path) for path in ("$.id", "$.after.id", "$.before.id"))]
    events = F.array_distinct(F.array_compact(F.array(*map(J.as_integer, ids))))
    return msgs.select("partition", "offset", events.alias("events"), names_user("value", users).alias("named"))


def events_of(found: DataFrame, source: DataFrame, users: Sequence[str]) -> DataFrame:
    """Ids of the users' events: those of messages that name a user, and those of their rows in the engagement table."""
    told = found.filter("named").select(F.explode("events").alias("id"))
    stored = source.filter(F.lower("user_id").isin([u.lower() for u in users])).select("id")
    return told.unionByName(stored).distinct()


def to_erase(found: DataFrame, events: DataFrame) -> DataFrame:
    """Messages (partition, offset) that name a user or belong to one of the users' events."""
    of_event = found.select("partition", "offset", F.explode("events").alias("id")).join(events, "id", "left_semi")
    return found.filter("named").select("partition", "offset").unionByName(of_event.select("partition", "offset")).distinct()
