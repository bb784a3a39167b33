"""Data quality: declared constraints, foreign keys, unique keys, reconciliations.

The source database would reject these rows at insert time; here they are
reported as rows, so a whole table is checked in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import checks as C
from ..functions import time as T

VIOLATION_COLUMNS = ["table_name", "row_ref", "column_name", "rule", "value"]


def _violations(df: DataFrame, table: str, row_ref: F.Column, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Explode one row per broken rule; ``rules`` are (column, rule, broken-condition)."""
    checks = F.array(*[
        F.when(
            cond,
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                (F.lit(None).cast("string") if rule == "not_null" else F.col(col).cast("string")).alias("value"),
            ),
        )
        for col, rule, cond in rules
    ])
    return (
        df.select(row_ref.alias("row_ref"), F.explode(F.array_compact(checks)).alias("v"))
        .select(F.lit(table).alias("table_name"), "row_ref", "v.*")
    )


def check_constraints(content: DataFrame, events: DataFrame, signals: DataFrame) -> DataFrame:
    # Identical input rows give identical violation rows, so duplicates are
    # removed from the (small) violations instead of shuffling whole rows.
    c = content
    content_v = _violations(
        c, "content_snapshots",
        F.concat_ws(" ", F.col("id"), F.date_format("snapshot_date", "yyyy-MM-dd")),
        [
            ("slug", "not_null", F.col("slug").isNull()),
            ("title", "not_null", F.col("title").isNull()),
            ("publish_ts", "not_null", F.col("publish_ts").isNull()),
            ("id", "uuid", ~C.is_uuid("id")),
            ("content_type", "allowed_values", ~C.null_or_in("content_type", C.CONTENT_TYPES)),
        ],
    )
    e = events
    event_v = _violations(
        e, "engagement_source", F.col("id").cast("string"),
        [
            ("event_ts", "not_null", F.col("event_ts").isNull()),
            ("content_id", "uuid", F.col("content_id").isNotNull() & ~C.is_uuid("content_id")),
            ("user_id", "uuid", F.col("user_id").isNotNull() & ~C.is_uuid("user_id")),
            ("event_type", "allowed_values", ~C.null_or_in("event_type", C.EVENT_TYPES)),
        ],
    )
    s = signals
    signal_v = _violations(
        s, "snapshot_signals", F.col("id"),
        [
            ("type", "not_null", F.col("type").isNull()),
            ("id", "max_length", F.length("id") > 255),
            ("type", "max_length", F.length("type") > 255),
        ],
    )
    return content_v.unionByName(event_v).unionByName(signal_v).distinct()


def foreign_key_violations(events: DataFrame, content: DataFrame) -> DataFrame:
    ids = content.select(F.col("id").alias("_cid")).distinct()
    return (
        events.filter(F.col("content_id").isNotNull())
        .join(ids, F.col("content_id") == F.col("_cid"), "left_anti")
        .select("id", "content_id")
    )


def unique_key_violations(content: DataFrame, events: DataFrame, signals: DataFrame) -> DataFrame:
    cid = (
        content.groupBy("snapshot_date", "id").count().filter("count > 1")
        .select(F.lit("content_snapshots").alias("table_name"), "snapshot_date",
                F.lit("id").alias("column_name"), F.col("id").alias("value"),
                F.col("count").alias("occurrences"))
    )
    slug = (
        content.select("snapshot_date", "slug", "id").distinct()
        .groupBy("snapshot_date", "slug").count().filter("count > 1")
        .filter(F.col("slug").isNotNull())
        .select(F.lit("content_snapshots").alias("table_name"), "snapshot_date",
                F.lit("slug").alias("column_name"), F.col("slug").alias("value"),
                F.col("count").alias("occurrences"))
    )

    def repeated(df: DataFrame, table: str) -> DataFrame:
        return (
            df.groupBy("id").count().filter("count > 1")
            .select(F.lit(table).alias("table_name"), F.lit(None).cast("date").alias("snapshot_date"),
                    F.lit("id").alias("column_name"), F.col("id").cast("string").alias("value"),
                    F.col("count").alias("occurrences"))
        )

    return cid.unionByName(slug).unionByName(repeated(events, "engagement_source")).unionByName(
        repeated(signals, "snapshot_signals")
    )


def daily_quality(events: DataFrame, content: DataFrame) -> DataFrame:
    ids = content.select(F.col("id").alias("_cid")).distinct()
    e = events.join(ids, F.col("content_id") == F.col("_cid"), "left")

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    return e.groupBy(T.utc_date("event_ts").alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        n(F.col("content_id").isNull()).alias("null_content_id"),
        n(F.col("content_id").isNotNull() & F.col("_cid").isNull()).alias("orphan_content_id"),
        n(F.col("user_id").isNull()).alias("null_user_id"),
        n(F.col("event_type").isNotNull() & ~F.col("event_type").isin(C.EVENT_TYPES)).alias("bad_event_type"),
        n(F.col("duration_ms").isNull()).alias("null_duration"),
        n(F.col("duration_ms") < 0).alias("negative_duration"),
        n(F.col("device").isNotNull() & ~F.col("device").isin(C.DEVICES)).alias("bad_device"),
    )


def reconcile(left: DataFrame, right: DataFrame, key: str, columns: list[str],
              left_status: str, right_status: str, comparators: dict | None = None) -> DataFrame:
    """Full outer join on ``key``; one row per key only on one side or differing in ``columns``.

    ``comparators`` maps a column to a function ``(left_col, right_col) -> equal?``;
    the default is NULL-safe equality.
    """
    comparators = comparators or {}
    lt = left.select(F.col(key).alias("_k"), F.struct(*columns).alias("_l"))
    rt = right.select(F.col(key).alias("_k2"), F.struct(*columns).alias("_r"))
    j = lt.join(rt, F.col("_k") == F.col("_k2"), "full_outer")
    diffs = []
    for c in columns:
        eq = comparators.get(c, lambda a, b: a.eqNullSafe(b))(F.col(f"_l.{c}"), F.col(f"_r.{c}"))
        diffs.append(F.when(~eq, F.lit(c)))
    diff_cols = F.array_compact(F.array(*diffs))
    status = (
        F.when(F.col("_k2").isNull(), F.lit(left_status))
        .when(F.col("_k").isNull(), F.lit(right_status))
        .when(F.size(diff_cols) > 0, F.lit("different"))
    )
    out = j.select(
        F.coalesce("_k", "_k2").alias(key),
        status.alias("status"),
        F.when(status == "different", diff_cols).otherwise(F.array().cast("array<string>")).alias("diff_columns"),
    )
    return out.filter(F.col("status").isNotNull())
