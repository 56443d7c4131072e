"""From the raw scan export to staged rows.

Staged rows are the cleaned, typed form every later job reads:

1. drop rows labelled with the excluded year (the ``year`` column, not the
   date; a missing year stays);
2. drop rows with a missing cell (null or a missing-value token) in any of the
   17 export columns;
3. type the fields of the remaining rows (``type_raw_scans``): a present
   number that does not parse fails the job;
4. parse the week date (a bad date fails the job), truncate the eight volumes
   toward zero;
5. encode the type label with the type dictionary (fitted on these rows when
   none is given: 0-based codes in ascending label order) and drop the label
   and the index column.

Steps 1 and 2 test the export's text, so each cell is typed once, after the
filters: Catalyst inlines a projection into a filter above it, and filtering
typed columns would evaluate every strict cast twice. Repeated rows stay. The
whole plan is narrow except the dictionary fit, which aggregates the distinct
labels.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcube.functions import MISSING_TOKENS
from starcube.operators.cleaning import (
    encode_labels,
    extend_label_dictionary,
    fit_label_dictionary,
    parse_date,
    truncate_columns,
)
from starcube.sources.scans import RAW_COLUMNS, VOLUME_COLUMNS, type_raw_scans
from starcube.sources.staged_csv import STAGED_COLUMNS

EXCLUDED_YEAR = 2015


def exclude_year(text: DataFrame, year: int = EXCLUDED_YEAR) -> DataFrame:
    """Raw text rows without those whose year label is ``year``; a missing year stays."""
    return text.where(~F.col("year").try_cast("int").eqNullSafe(F.lit(year)))


def drop_incomplete_scans(text: DataFrame) -> DataFrame:
    """Raw text rows with no missing cell in any of the 17 export columns."""
    # A null cell is not among the tokens either: the test is null then, and the row is dropped.
    filled = (~F.col(c).isin(*MISSING_TOKENS) if c != "delivered_at" else F.col(c).isNotNull() for c in RAW_COLUMNS)
    return text.where(reduce(Column.__and__, filled))


def truncate_volumes(typed: DataFrame) -> DataFrame:
    """The eight volume columns of typed rows truncated toward zero to bigint, row by row."""
    return truncate_columns(typed, VOLUME_COLUMNS)


def complete_rows(text: DataFrame, year: int = EXCLUDED_YEAR, keep_price_text: bool = False, whole_volumes: bool = False) -> DataFrame:
    """Typed rows left after the year exclusion and the incomplete-row drop."""
    return type_raw_scans(drop_incomplete_scans(exclude_year(text, year)), keep_price_text, True, whole_volumes)


def fit_type_dictionary(complete: DataFrame) -> DataFrame:
    """(type, type_encoded) over the labels of complete, non-excluded rows."""
    return fit_label_dictionary(complete, "type", "type_encoded")


def clean_labelled(text: DataFrame, year: int = EXCLUDED_YEAR, keep_price_text: bool = False) -> DataFrame:
    """Complete rows typed, dated and truncated, still carrying the ``type`` label (no index column).

    Everything of staging except the label encoding; narrow, one pass.
    """
    complete = complete_rows(text, year, keep_price_text, whole_volumes=True)
    return parse_date(complete, "week_date", "date").drop("row_no", "week_date")


def encode_type(labelled: DataFrame, dictionary: DataFrame, keep_price_text: bool = False) -> DataFrame:
    """Staged rows from ``clean_labelled`` rows: the label replaced by its code in ``dictionary``."""
    encoded = encode_labels(labelled, dictionary, "type", "type_encoded")
    extra = ["average_price_text"] if keep_price_text else []
    return encoded.select(*STAGED_COLUMNS, *extra)


def stage_scans(
    text: DataFrame,
    dictionary: DataFrame | None = None,
    year: int = EXCLUDED_YEAR,
    extend: bool = True,
    keep_price_text: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(staged rows, type dictionary used) from raw text rows.

    With ``dictionary`` the labels keep its codes (labels it lacks are added
    after its largest code unless ``extend`` is False, in which case they get
    a null code); without one it is fitted on the rows. Only a fixed
    dictionary (``extend=False``) works on a streaming frame, since fitting or
    extending reads the labels of the rows. Staged columns follow
    ``STAGED_COLUMNS``; with ``keep_price_text`` the price's text is carried
    along as ``average_price_text``.
    """
    labelled = clean_labelled(text, year, keep_price_text)
    if dictionary is None:
        dictionary = fit_type_dictionary(labelled)
    elif extend:
        dictionary = extend_label_dictionary(dictionary, labelled, "type", "type_encoded")
    return encode_type(labelled, dictionary, keep_price_text), dictionary


def clean_scans(text: DataFrame, dictionary: DataFrame | None = None, year: int = EXCLUDED_YEAR) -> DataFrame:
    """Staged rows (``STAGED_COLUMNS``) from raw text rows."""
    staged, _ = stage_scans(text, dictionary, year)
    return staged


def week_dates(typed: DataFrame) -> DataFrame:
    """(week_date, date) for every distinct present week-date text; a bad date fails the job."""
    return parse_date(typed.select("week_date").where(F.col("week_date").isNotNull()).distinct(), "week_date", "date")
