"""Column builders used by the order jobs.

Every builder returns a ``Column`` made of built-in Spark expressions, so it
stays inside whole-stage code generation.  Flags are integer 0/1 and are 0
(never NULL) when their input is NULL; day differences count calendar dates.
"""

from __future__ import annotations

import json

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Text layout of every stored timestamp.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The same layout as a pattern, so that near misses (fractional seconds,
# a 'T' separator, dates alone, slashes) never parse.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_array(values: list[str]) -> Column:
    """A constant array of texts; however long it is, the plan holds one expression."""
    return F.from_json(F.lit(json.dumps(values)), "array<string>")


def flag(condition: Column) -> Column:
    """1 where ``condition`` holds, else 0 (also when it is NULL)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def null_if_token(c: ColumnOrName, token: str = "NA") -> Column:
    """NULL where the text equals ``token`` exactly (case-sensitive)."""
    c = _col(c)
    return F.when(c == F.lit(token), F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(c: ColumnOrName, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Text to timestamp; anything not exactly in ``fmt`` becomes NULL."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(fmt))
    if fmt == TIMESTAMP_FORMAT:
        return F.when(c.rlike(TIMESTAMP_SHAPE), parsed)
    return parsed


def normalize_category(c: ColumnOrName) -> Column:
    """Trim U+0020 spaces at both ends and lower-case; tabs are kept."""
    return F.lower(F.trim(_col(c)))


def category_indicators(c: ColumnOrName, vocabulary: list[str]) -> dict[str, Column]:
    """One 0/1 column per vocabulary value, named ``payment_<value>``."""
    c = _col(c)
    return {f"payment_{v}": flag(c == F.lit(v)) for v in vocabulary}


def surface_area(length: ColumnOrName, width: ColumnOrName, height: ColumnOrName) -> Column:
    """Box surface in cm^2, 2(lw + lh + wh), as a long; NULL if a side is NULL."""
    l, w, h = (_col(x).cast("long") for x in (length, width, height))
    return F.lit(2) * (l * w + l * h + w * h)


def amount(price: ColumnOrName, shipping: ColumnOrName) -> Column:
    """Billed amount of an item: price plus shipping; NULL if either is NULL."""
    return _col(price) + _col(shipping)


def payment_by_installment(max_installments: ColumnOrName) -> Column:
    return flag(_col(max_installments) > 1)


def delivery_delay(delivered: ColumnOrName, estimated: ColumnOrName) -> Column:
    """Calendar days from the promised date to delivery; negative is early."""
    return F.datediff(_col(delivered), _col(estimated))


def carrier_pickup_speed(carrier: ColumnOrName, approved: ColumnOrName) -> Column:
    """Calendar days from payment approval to carrier handover (not clamped)."""
    return F.datediff(_col(carrier), _col(approved))


def customer_wait_time(delivered: ColumnOrName, purchased: ColumnOrName) -> Column:
    """Calendar days from purchase to delivery."""
    return F.datediff(_col(delivered), _col(purchased))


def delivery_performance(delay: ColumnOrName) -> Column:
    """Size of the delay, early or late."""
    return F.abs(_col(delay))


def is_late_delivery(delay: ColumnOrName) -> Column:
    """1 when delivered after the promised calendar day."""
    return flag(_col(delay) > 0)


def high_installments(max_installments: ColumnOrName, threshold: int = 3) -> Column:
    return flag(_col(max_installments) > threshold)


def heavy_order(weight_g: ColumnOrName, threshold_g: int = 10) -> Column:
    """1 when the order weighs more than ``threshold_g`` grams."""
    return flag(_col(weight_g) > threshold_g)


def _per_item(total: ColumnOrName, items: ColumnOrName) -> Column:
    return F.try_divide(_col(total).cast("double"), _col(items).cast("double"))


def avg_product_weight(weight: ColumnOrName, items: ColumnOrName) -> Column:
    """Order weight per item row, items of unknown weight included."""
    return _per_item(weight, items)


def avg_product_surface_area(area: ColumnOrName, items: ColumnOrName) -> Column:
    return _per_item(area, items)


def avg_product_price(paid: ColumnOrName, items: ColumnOrName) -> Column:
    """Amount paid per item row, so shipping is included."""
    return _per_item(paid, items)


def order_hour(ts: ColumnOrName) -> Column:
    return F.hour(_col(ts))


def order_weekday(ts: ColumnOrName) -> Column:
    """1 is Sunday, 7 is Saturday."""
    return F.dayofweek(_col(ts))


def is_weekend(ts: ColumnOrName) -> Column:
    return flag(F.dayofweek(_col(ts)).isin(1, 7))


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    ts = _col(ts)
    return {"order_month": F.month(ts), "order_quarter": F.quarter(ts), "order_year": F.year(ts)}


def is_end_of_month(ts: ColumnOrName, offset: int = 5) -> Column:
    """1 on the last ``offset + 1`` days of the month."""
    ts = _col(ts)
    return flag(F.datediff(F.last_day(ts), ts) <= offset)


def days_since_start_of_month(ts: ColumnOrName) -> Column:
    """Day of the month; the first is 1."""
    return F.dayofmonth(_col(ts))


def is_holiday_season(ts: ColumnOrName, months: tuple[int, ...] = (11, 12)) -> Column:
    return flag(F.month(_col(ts)).isin(*months))


def review_score_label(score: ColumnOrName, threshold: int = 4) -> Column:
    """1 for a positive review (score at least ``threshold``), else 0."""
    return flag(_col(score) >= threshold)


def positive_probability(probability: ColumnOrName) -> Column:
    """Probability of class 1 from an MLlib probability vector or a 2-array."""
    return vector_to_array(_col(probability))[1]
