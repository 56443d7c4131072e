"""Titled text report sink.

A report is a list of sections, each a title and a result DataFrame. Each
section becomes a title line `` ==== <title> ==== `` followed by one line per
result row, the row's values in column order rendered as ``(v1, v2, ...)`` with
nulls shown as ``NULL``. An empty result keeps its title.

The report is never collected: sections are unioned into one DataFrame with
sort keys and written once as parquet; that copy is globally sorted (a
range-partitioned sort) and written as a text folder whose part files, read in
name order, give the lines in report order.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = "NULL"


@dataclass(frozen=True)
class Section:
    """One report section.

    ``order_by`` gives the row order to keep within the section (ascending
    columns of ``result``; a column named with a leading underscore, such as a
    rank, orders rows without being shown). When empty, rows are ordered by
    their rendered line.
    """

    title: str
    result: DataFrame
    order_by: tuple[str, ...] = field(default_factory=tuple)


def render_line(df: DataFrame) -> Column:
    """``(v1, v2, ...)`` from the row's columns in order; nulls become ``NULL``."""
    parts = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(NULL_MARKER)) for c in df.columns]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def report_frame(sections: list[Section]) -> DataFrame:
    """All sections as rows (section_no, title, line) plus sort keys.

    Sort keys: ``_kind`` (0 title, 1 row), then up to three typed keys taken
    from the section's ``order_by`` columns (as text, date and number), then
    the line. Sorting on them reproduces each section's required order.
    """
    frames = []
    for no, sec in enumerate(sections, start=1):
        spark = sec.result.sparkSession
        title = spark.range(1).select(
            F.lit(no).alias("section_no"),
            F.lit(sec.title).alias("title"),
            F.lit(f" ==== {sec.title} ==== ").alias("line"),
            F.lit(0).alias("_kind"),
            F.lit(None).cast("bigint").alias("_k_num"),
            F.lit(None).cast("string").alias("_k_text"),
            F.lit(None).cast("date").alias("_k_date"),
        )
        res = sec.result
        keys = {"_k_num": F.lit(None).cast("bigint"), "_k_text": F.lit(None).cast("string"), "_k_date": F.lit(None).cast("date")}
        for c in sec.order_by:
            dtype = dict(res.dtypes)[c]
            if dtype == "date":
                keys["_k_date"] = F.col(c)
            elif dtype in ("int", "bigint", "smallint", "tinyint"):
                keys["_k_num"] = F.col(c).cast("bigint")
            else:
                keys["_k_text"] = F.col(c).cast("string")
        shown = res.drop(*[c for c in res.columns if c.startswith("_")])
        rows = res.select(
            F.lit(no).alias("section_no"),
            F.lit(sec.title).alias("title"),
            render_line(shown).alias("line"),
            F.lit(1).alias("_kind"),
            keys["_k_num"].alias("_k_num"),
            keys["_k_text"].alias("_k_text"),
            keys["_k_date"].alias("_k_date"),
        )
        frames.append(title)
        frames.append(rows)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


REPORT_ORDER: tuple[str, ...] = ("section_no", "_kind", "_k_num", "_k_text", "_k_date", "line", "_row")


def write_report(sections: list[Section], path: str, rows_path: str | None = None) -> DataFrame:
    """Write the report as a text folder in report order; return (section_no, title, line).

    The sections are computed once: their rows (with sort keys) are written as
    parquet to ``rows_path`` (default: ``path`` + ``_rows``), and the sorted
    text is written from that copy, so the range sort's sampling pass and the
    returned frame read the parquet copy instead of recomputing the reports.
    Both folders must not exist yet (nothing is overwritten). The returned
    DataFrame is the report in report order, read from the parquet copy.
    """
    rows_path = rows_path or f"{path.rstrip('/')}_rows"
    report_frame(sections).withColumn("_row", F.monotonically_increasing_id()).write.parquet(rows_path)
    rows = sections[0].result.sparkSession.read.parquet(rows_path)
    ordered = rows.orderBy(*REPORT_ORDER)
    ordered.select("line").write.text(path)
    return ordered.select("section_no", "title", "line")
