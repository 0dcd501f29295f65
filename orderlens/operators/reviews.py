"""Reviews: typing, removal of reused review ids and the latest review per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import distinct_rows, parse_timestamps, sentinel_to_null
from orderlens.operators.joins import dealt_out
from orderlens.sources.schemas import REVIEW_TIMESTAMPS

REVIEW_KEY = ["review_id", "order_id"]
REVIEW_COLUMNS = [
    "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
    "review_creation_date", "review_answer_timestamp",
]
LATEST_REVIEW_COLUMNS = [
    "order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp",
]


def typed_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct (review_id, order_id) rows, ``NA`` as NULL, timestamps parsed."""
    out = sentinel_to_null(distinct_rows(reviews, REVIEW_KEY))
    return parse_timestamps(out, REVIEW_TIMESTAMPS).select(*REVIEW_COLUMNS)


def drop_repeated_keys(df: DataFrame, key: str, other: str) -> DataFrame:
    """Remove every row whose ``key`` appears with more than one ``other``.

    ``df`` holds one row per (key, other).  A key is kept only when its
    smallest and largest ``other`` agree, which one partially aggregated
    shuffle on ``key`` decides; no anti join back to the table is needed.
    """
    payload = F.struct(*[F.col(c) for c in df.columns])
    kept = (df.groupBy(key)
            .agg(F.min(other).alias("_lo"), F.max(other).alias("_hi"),
                 F.any_value(payload).alias("_row"))
            .where(F.col("_lo") == F.col("_hi")))
    return kept.select("_row.*")


def unique_review_ids(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed reviews whose id is used by exactly one order.

    ``columns`` limits what is read and shuffled; the texts can be most of a
    review's bytes.

    Works on the raw rows directly: exact copies share their order id, so
    they never make an id look reused, and whichever copy survives is the
    same row.  Typing runs after the shuffle, on the surviving rows.
    """
    columns = columns or REVIEW_COLUMNS
    kept = drop_repeated_keys(reviews.select(*columns), "review_id", "order_id")
    return parse_timestamps(sentinel_to_null(kept), REVIEW_TIMESTAMPS).select(*columns)


def latest_per_key(df: DataFrame, key: str, time: str, tiebreak: str,
                   columns: list[str]) -> DataFrame:
    """The newest row per ``key`` by ``time``; NULL times last, ties to the
    smallest ``tiebreak``.

    Implemented as ``min_by`` over a sort key, a partially aggregated
    shuffle: each task keeps one candidate per key before rows move.
    """
    order = F.struct(F.col(time).isNull(), -F.unix_micros(F.col(time)), F.col(tiebreak))
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    picked = df.groupBy(key).agg(F.min_by(payload, order).alias("_row"))
    return picked.select(key, "_row.*")


def latest_review_per_order(unique: DataFrame) -> DataFrame:
    return latest_per_key(unique, "order_id", "review_creation_date", "review_id",
                          LATEST_REVIEW_COLUMNS)


def latest_reviews(reviews: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each order's newest review from the raw rows, without the review texts.

    With ``tasks`` so many of them share the reviews, dealt out by id and then by order.
    """
    if not tasks:
        return latest_review_per_order(unique_review_ids(reviews, LATEST_REVIEW_COLUMNS))
    unique = unique_review_ids(dealt_out(reviews.select(*LATEST_REVIEW_COLUMNS), "review_id", tasks), LATEST_REVIEW_COLUMNS)
    return latest_review_per_order(dealt_out(unique, "order_id", tasks))
