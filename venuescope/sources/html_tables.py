"""Rows of the first HTML table of stored pages.

Spark has no HTML parser (``xpath`` needs well-formed XML), so the cell
extraction is a vectorised pandas UDF around the standard library's
``html.parser``: one Arrow batch of pages in, one ``(has_table, rows)``
struct per page out.  Choosing the fetch, naming the columns and exploding
the rows stay in Spark.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

PARSED_TABLE = T.StructType(
    [
        T.StructField("has_table", T.BooleanType()),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


# Most columns that one cell may cover, as browsers have it.
MOST_COLUMNS = 1000

# A cell as parsed: its text, and the rows and columns that it covers.
Cell = tuple[str, int, int]


def _span(attrs: list[tuple[str, str | None]], name: str) -> int:
    """A cell's span; one that is missing, invalid or zero counts as 1."""
    value = (dict(attrs).get(name) or "").strip()
    return max(1, int(value)) if value.isascii() and value.isdigit() else 1


def fill_spans(rows: list[list[Cell]]) -> list[list[str | None]]:
    """Give each cell's text to every position that it covers.  A row's own
    cells take its free positions from left to right; a position before the
    row's last one that no cell covers is None."""
    filled, held = [], {}  # column -> text and rows left, from the rows above
    for cells in rows:
        row: dict[int, str] = {column: text for column, (text, _) in held.items()}
        below = {column: (text, left - 1) for column, (text, left) in held.items() if left > 1}
        column = 0
        for text, down, across in cells:
            while column in row:
                column += 1
            for place in range(column, column + min(across, MOST_COLUMNS)):
                row.setdefault(place, text)
                if down > 1:
                    below.setdefault(place, (text, down - 1))
        filled.append([row.get(place) for place in range(max(row, default=-1) + 1)])
        held = below
    return filled


class _FirstTableCells(HTMLParser):
    """Collects the cell texts of the first ``<table>`` in document order.

    Cells of a table nested inside a cell count as text of the outer cell.
    Missing ``</td>`` and ``</tr>`` end tags are implied by the next cell or
    row, as browsers do.  Character references are decoded by the parser.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0
        self.rows: list[list[Cell]] = []
        self._row: list[Cell] | None = None
        self._spans = (1, 1)
        self._cell: list[str] | None = None

    def _close_cell(self) -> None:
        if self._cell is not None:
            if self._row is None:
                self._row = []
            self._row.append(("".join(self._cell).strip(), *self._spans))
            self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append(self._row)
            self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.found = True
            self.depth += 1
            return
        if self.depth != 1:
            return
        if tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            self._cell = []
            self._spans = (_span(attrs, "rowspan"), _span(attrs, "colspan"))

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "table":
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()

    def handle_data(self, data):
        if self.depth >= 1 and not self.done and self._cell is not None:
            self._cell.append(data)


def parse_first_table(html: str | None) -> tuple[bool, list[list[str | None]]]:
    """``(has_table, rows)`` of the first table of one page; each row is the
    list of its positions' trimmed text, spans filled in."""
    if not html:
        return False, []
    parser = _FirstTableCells()
    parser.feed(html)
    parser.close()
    if parser.found and not parser.done:
        parser._close_row()
    return parser.found, fill_spans(parser.rows)


@pandas_udf(PARSED_TABLE)
def first_html_table(html: pd.Series) -> pd.DataFrame:
    """Vectorised ``parse_first_table`` over a batch of pages."""
    parsed = [parse_first_table(h) for h in html]
    return pd.DataFrame(
        {"has_table": [p[0] for p in parsed], "rows": [p[1] for p in parsed]}
    )


# Parsing is the costly step.  Marked non-deterministic so the optimizer keeps
# it in one projection instead of copying it into every filter and column
# that reads its result, which would parse each page several times.
_parse_once = first_html_table.asNondeterministic()


def _header_position(header: Column, name: str, default: int) -> Column:
    """1-based position of ``name`` among the header cells (case-blind), or
    ``default`` when the header lacks it."""
    found = F.array_position(F.transform(header, lambda h: F.lower(h)), name.lower())
    return F.when(found > 0, found).otherwise(F.lit(default))


def fetch_status(pages: DataFrame) -> DataFrame:
    """Every fetch with its parsed first table and why it is unusable.

    Columns: page_id, url, fetched_at, http_status, rows, problem, where problem is
    'http_status', 'no_html', 'no_table' or null for a usable fetch.  Only
    pages whose status and body allow it are sent to the parser.
    """
    parseable = (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.length("html") > 0)
    parsed = pages.select(
        "page_id",
        "url",
        "fetched_at",
        "http_status",
        _parse_once(F.when(parseable, F.col("html"))).alias("table"),
        parseable.alias("parseable"),
    )
    problem = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http_status"))
        .when(~F.col("parseable"), F.lit("no_html"))
        .when(~F.col("table.has_table"), F.lit("no_table"))
    )
    return parsed.select(
        "page_id", "url", "fetched_at", "http_status", F.col("table.rows").alias("rows"), problem.alias("problem")
    )


def latest_usable_fetch(status: DataFrame) -> DataFrame:
    """Per url, the usable fetch with the greatest (fetched_at, page_id).

    A single aggregate with map-side partial aggregation; earlier or failed
    fetches never win over a later usable one and a later failed fetch never
    hides an earlier usable one.
    """
    usable = status.filter(F.col("problem").isNull())
    best = usable.groupBy("url").agg(
        F.max_by(
            F.struct("page_id", "fetched_at", "rows"), F.struct("fetched_at", "page_id")
        ).alias("best")
    )
    return best.select("url", "best.page_id", "best.fetched_at", "best.rows")


def postal_page_rows(pages: DataFrame) -> DataFrame:
    """``postal_rows_of`` the fetches in ``pages``."""
    return postal_rows_of(fetch_status(pages))


def postal_rows_of(status: DataFrame) -> DataFrame:
    """Postal-code rows of the first table of each url's latest usable fetch.

    Columns: url, page_id, fetched_at, row_pos (1-based among data rows),
    postcode, borough, neighbourhood.  Cells are picked by header name.
    """
    chosen = latest_usable_fetch(status)
    header = F.get(F.col("rows"), 0)
    with_pos = chosen.select(
        "url",
        "page_id",
        "fetched_at",
        "rows",
        _header_position(header, "Postcode", 1).alias("p_postcode"),
        _header_position(header, "Borough", 2).alias("p_borough"),
        _header_position(header, "Neighbourhood", 3).alias("p_neighbourhood"),
    )
    exploded = with_pos.select(
        "url", "page_id", "fetched_at", "p_postcode", "p_borough", "p_neighbourhood",
        F.posexplode("rows").alias("row_pos", "cells"),
    ).filter(F.col("row_pos") >= 1)
    return exploded.select(
        "url",
        "page_id",
        "fetched_at",
        F.col("row_pos").cast("int").alias("row_pos"),
        F.get(F.col("cells"), F.col("p_postcode") - 1).alias("postcode"),
        F.get(F.col("cells"), F.col("p_borough") - 1).alias("borough"),
        F.get(F.col("cells"), F.col("p_neighbourhood") - 1).alias("neighbourhood"),
    )


def census_page_rows(status: DataFrame) -> DataFrame:
    """Residents by age group from the fetches in ``status`` (see
    ``fetch_status``): url, page_id, row_pos (1-based among data rows),
    borough, postcode, age_group and residents, all text as written."""
    rows = latest_usable_fetch(status).select("url", "page_id", F.posexplode("rows").alias("row_pos", "cells"))
    names = ("borough", "postcode", "age_group", "residents")
    return rows.filter("row_pos >= 1").select("url", "page_id", "row_pos", *[F.get("cells", F.lit(i)).alias(name) for i, name in enumerate(names)])


def fetches_without_table(status: DataFrame) -> DataFrame:
    """Fetches that yield no table: page_id, url, http_status and reason."""
    return status.filter(F.col("problem").isNotNull()).select("page_id", "url", "http_status", F.col("problem").alias("reason"))


def postal_page_quarantine(pages: DataFrame) -> DataFrame:
    """``unused_fetches`` of the fetches in ``pages``."""
    return unused_fetches(fetch_status(pages))


def unused_fetches(status: DataFrame) -> DataFrame:
    """Fetches that contribute no rows, with the reason: 'http_status',
    'no_html', 'no_table' or 'superseded' (a later usable fetch of the same
    url was used instead)."""
    chosen = latest_usable_fetch(status).select("page_id")
    unused = status.join(chosen, "page_id", "left_anti")
    return unused.select(
        "page_id", "url", F.coalesce("problem", F.lit("superseded")).alias("reason")
    )
