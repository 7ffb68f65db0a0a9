"""Cleaning of raw measurement text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that CSV readers conventionally treat as a missing value, exactly as written.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]

# Lower-cased words that mean "no value" when they stand alone in a measurement.
NULL_WORDS = ["na", "n/a", "nan", "-nan", "null", "none", "<na>", "#n/a", "#na"]

# A plain ASCII decimal: optional spaces or tabs, optional sign, digits with an
# optional point (or a point and digits), optional exponent.
DECIMAL_BODY = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"
DECIMAL_PATTERN = r"^" + DECIMAL_BODY + r"\z"


def strip_marks(value: Column) -> Column:
    """Delete every percent sign and comma (``98%`` -> ``98``, ``1,200`` -> ``1200``)."""
    return F.translate(value, "%,", "")


def parse_decimal(value: Column) -> Column:
    """The number a plain-decimal text spells (after :func:`strip_marks`), else NULL.

    Overflow gives an infinity; :func:`clean_numeric` turns that into NULL too.
    """
    text = strip_marks(value)
    return F.when(text.rlike(DECIMAL_PATTERN), text).try_cast("double")


def is_finite(x: Column) -> Column:
    return F.abs(x) < F.lit(float("inf"))


def clean_numeric(value: Column) -> Column:
    """Parse measurement text as a finite number, else NULL.

    A bare cast is too lenient (it reads ``5F`` as 5 and ``0x1p3`` as 8), so the
    text must first match a plain decimal; overflow to infinity is rejected too.
    """
    parsed = parse_decimal(value)
    return F.when(is_finite(parsed), parsed)


def unparsed_reason(value: Column) -> Column:
    """Why a non-null text fails :func:`clean_numeric` (NULL when it parses)."""
    text = F.regexp_replace(strip_marks(value), r"^\s+|\s+$", "")
    return (F.when(value.isNull() | clean_numeric(value).isNotNull(), F.lit(None))
            .when(text == "", "empty")
            .when(F.lower(text).isin(NULL_WORDS), "null_word")
            .when(text.rlike(r"[^\x00-\x7F]"), "non_ascii")
            .when(text.rlike(DECIMAL_PATTERN), "non_finite")
            .otherwise("not_numeric"))


def null_token_to_null(field: Column) -> Column:
    """Map a CSV field that spells a missing value to NULL; other text is kept as is."""
    return F.when(~field.isin(NULL_TOKENS), field)
