"""Type-2 history (slowly changing dimension) of the customer and product masters.

Timestamp strategy: a key's open version is replaced only when the source shows
a *strictly later* version value; otherwise nothing changes, even if attributes
differ.  Keys missing from a load stay open.  Each version carries
version_at = valid_from (the version value that opened it), valid_to (the value
that closed it, NULL while open) and scd_id (a hash of key and version_at).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions import rules as R


def _source_rows(source: DataFrame, key: str, version_col: str, attributes: tuple[str, ...]) -> DataFrame:
    """One row per key and version value: exact copies count once, NULL versions are ignored."""
    return source.where(F.col(version_col).isNotNull()).select(*attributes).dropDuplicates()


def _versions(rows: DataFrame, key: str, version_col: str, attributes: tuple[str, ...], valid_to) -> DataFrame:
    v = F.col(version_col)
    return rows.select(
        R.surrogate_key(key, R.timestamp_text(v)).alias("scd_id"),
        *attributes,
        v.alias("version_at"),
        v.alias("valid_from"),
        valid_to.cast("timestamp").alias("valid_to"),
    )


def scd2_merge(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    version_col: str,
    attributes: tuple[str, ...],
) -> DataFrame:
    """Apply one extract to a history and return the next history.

    Closed versions pass through untouched; only open versions are joined (full
    outer, on the key) with the extract.  Applying the same extract twice
    changes nothing.  The extract must hold at most one row per key after exact
    copies are removed.
    """
    src = _source_rows(source, key, version_col, attributes)
    if history is None:
        return _versions(src, key, version_col, attributes, F.lit(None))
    closed = history.where(F.col("valid_to").isNotNull())
    open_rows = history.where(F.col("valid_to").isNull())
    incoming = src.select(*[F.col(c).alias(f"_src_{c}") for c in attributes])
    j = open_rows.join(incoming, open_rows[key] == incoming[f"_src_{key}"], "full")
    src_v, open_v = F.col(f"_src_{version_col}"), F.col("version_at")
    is_new = open_v.isNull()
    newer = open_v.isNotNull() & src_v.isNotNull() & (src_v > open_v)
    history_cols = history.columns
    kept_open = j.where(open_v.isNotNull() & ~newer).select(*history_cols)
    closing = j.where(newer).select(
        *[c for c in history_cols if c != "valid_to"], src_v.alias("valid_to")
    ).select(*history_cols)
    opened_src = j.where(is_new | newer).select(*[F.col(f"_src_{c}").alias(c) for c in attributes])
    opened = _versions(opened_src, key, version_col, attributes, F.lit(None)).select(*history_cols)
    return closed.unionByName(kept_open).unionByName(closing).unionByName(opened)


def scd2_replay(
    loads: DataFrame,
    key: str,
    version_col: str,
    attributes: tuple[str, ...],
    load_col: str = "load_id",
) -> DataFrame:
    """The history that applying every load in ascending ``load_col`` order produces,
    computed in one pass.

    A row opens a version exactly when its version value exceeds every value the
    key showed in earlier loads (the open version is always the running maximum);
    it is closed by the next version that opens.  Only rows of the same key are
    compared, so the work partitions by key.
    """
    rows = loads.where(F.col(version_col).isNotNull()).select(load_col, *attributes).dropDuplicates()
    v = F.col(version_col)
    earlier = Window.partitionBy(key).orderBy(load_col).rowsBetween(Window.unboundedPreceding, -1)
    opened = rows.withColumn("_prev_max", F.max(v).over(earlier)).where(
        F.col("_prev_max").isNull() | (v > F.col("_prev_max"))
    )
    closes = F.lead(v).over(Window.partitionBy(key).orderBy(load_col))
    return _versions(opened.withColumn("_valid_to", closes), key, version_col, attributes, F.col("_valid_to"))


def mask_history_contacts(history: DataFrame) -> DataFrame:
    """Replace email and phone with their masked forms; every other column is kept."""
    cols = []
    for c in history.columns:
        if c == "email":
            cols.append(R.mask_email("email").alias("masked_email"))
        elif c == "phone":
            cols.append(R.mask_phone("phone").alias("masked_phone"))
        else:
            cols.append(F.col(c))
    return history.select(*cols)


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    ts_col: str,
    attributes: list[str],
) -> DataFrame:
    """Attach to each fact row the attributes of the history version of its key
    valid at ``ts_col`` (valid_from <= ts < valid_to, NULL valid_to open-ended).

    An equi-join on the key with the period as an extra condition: versions of
    one key never overlap, so at most one matches and the row count is kept.
    """
    h = history.select(
        F.col(key).alias("_h_key"),
        *[F.col(a).alias(f"_h_{a}") for a in attributes],
        F.col("valid_from").alias("_h_valid_from"),
        F.col("valid_to").alias("_h_valid_to"),
    )
    ts = facts[ts_col]
    cond = (
        (facts[key] == h["_h_key"])
        & (h["_h_valid_from"] <= ts)
        & (h["_h_valid_to"].isNull() | (ts < h["_h_valid_to"]))
    )
    j = facts.join(h, cond, "left")
    return j.select(
        *facts.columns,
        *[F.col(f"_h_{a}").alias(a) for a in attributes],
        F.col("_h_valid_from").alias("valid_from"),
    )
