"""Sheet-shaped CSV exports: one file per hub, banner rows on top, columns named by position.

Rosters and form tabs live in spreadsheets whose first rows are instructions; the header
sits on a fixed row (3 for rosters, 2 for forms) and data starts below it.  These readers
and writers map such exports to and from the roster table, keeping the sheet's row order
as ``row_seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterkit.functions import scalars as fx
from rosterkit.session import stored
from rosterkit.sources.tables import SCHEMAS

# Text columns of a roster sheet, in sheet order (columns A to R).
ROSTER_SHEET_COLUMNS = [
    f.name for f in SCHEMAS["roster"].fields if f.name not in ("hub", "row_seq", "extra")
]
ROSTER_HEADER_ROW = 3
# Added columns looked for at first; the number is doubled until every sheet fits.
ADDED_COLUMNS = 32
# No cell holds this character: it lets the reader tell missing cells from blank ones.
_MISSING = "\x01"
FORM_HEADER_ROW = 2


def grid_scan(
    spark: SparkSession,
    path: str,
    names: list[str],
    header_row: int = ROSTER_HEADER_ROW,
    line_end: str | None = "\n",
) -> DataFrame:
    """(hub, row_seq, *names) from every sheet export below ``path``.

    Files are found below ``hub=<name>`` folders; cells are read as text by position
    (short rows are padded with nulls, cells beyond ``names`` are dropped) and the rows up
    to ``header_row`` are skipped.  ``row_seq`` is the sheet row number.  A multi-line CSV
    file is read whole by one task in file order, so a row's position is its distance from
    the first row of its file; the per-file first rows form a table with one row per sheet.
    The sheets are parsed once and saved, as their rows are needed several times.
    With ``line_end`` None each file's own line ends are found out, as exports of other
    programs need; line breaks inside cells then become ``\\n``.
    """
    # The hub folder name is declared as text, so a hub named like a number stays text.
    schema = T.StructType([T.StructField(n, T.StringType()) for n in [*names, "hub"]])
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    raw = stored(
        reader.schema(schema)
        .option("multiLine", True)
        .option("escape", '"')
        .option("header", False)
        .option("nullValue", _MISSING)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .withColumn("_file", F.col("_metadata.file_path"))
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    firsts = stored(raw.groupBy("_file").agg(F.min("_mono").alias("_first")))
    sheet_row = F.col("_mono") - F.col("_first") + 1
    return (
        raw.join(F.broadcast(firsts), "_file")
        .withColumn("row_seq", sheet_row)
        .where(F.col("row_seq") > header_row)
        .select("hub", "row_seq", *names)
    )


def roster_sheets(
    spark: SparkSession, path: str, added_columns: int = ADDED_COLUMNS, line_end: str | None = "\n"
) -> DataFrame:
    """Roster exports as the all-text roster table.

    Columns that a hub added right of the fixed ones become ``extra``, in sheet order and
    named by the header row; cells missing from a row have no entry.  The sheets are looked through
    for their width first, beginning with ``added_columns``.
    """
    while True:
        places = [f"_added_{k}" for k in range(added_columns + 1)]
        grid = grid_scan(spark, path, [*ROSTER_SHEET_COLUMNS, *places], ROSTER_HEADER_ROW - 1, line_end)
        if grid.where(F.col(places[-1]).isNotNull()).isEmpty():
            break
        added_columns *= 2
    headers = grid.where(F.col("row_seq") == ROSTER_HEADER_ROW).select("hub", F.array(*places).alias("_headers"))
    cells = F.transform(
        F.array(*places),
        lambda value, k: F.struct(F.coalesce(F.get("_headers", k), F.lit("")).alias("header"), value.alias("value")),
    )
    extra = F.filter(cells, lambda cell: cell["value"].isNotNull()).cast(SCHEMAS["roster"]["extra"].dataType)
    return grid.where(F.col("row_seq") > ROSTER_HEADER_ROW).join(F.broadcast(headers), "hub").select(
        "hub", "row_seq", *ROSTER_SHEET_COLUMNS, extra.alias("extra")
    )


def to_sheet_text(roster: DataFrame) -> DataFrame:
    """A typed roster back as sheet text: times as ``MM/dd/yyyy HH:mm:ss``, dates as
    ``yyyy-MM-dd``, numbers as digits, hub-added columns kept."""
    typed = {f.name: f.dataType for f in roster.schema.fields}

    def text(c: str) -> Column:
        t = typed[c]
        if isinstance(t, (T.TimestampNTZType, T.TimestampType)):
            return fx.format_sheet_time(c)
        if isinstance(t, T.DateType):
            return F.date_format(c, "yyyy-MM-dd")
        return F.col(c).cast("string")

    return roster.select("hub", "row_seq", *[text(c).alias(c) for c in ROSTER_SHEET_COLUMNS], "extra")


def _added_columns(roster: DataFrame) -> DataFrame:
    """(hub, added) of every hub: the columns it added, as ``place`` in the row and ``header``, in sheet order.

    Rows that list the same headers in the same order share their columns.
    """
    cells = roster.select("hub", F.posexplode_outer("extra").alias("place", "cell"))
    column = F.struct("place", F.coalesce("cell.header", F.lit("")).alias("header"))
    # Rows without a hub have no sheet that could have added columns.
    column = F.when(F.col("place").isNotNull() & F.col("hub").isNotNull(), column)
    return cells.groupBy("hub").agg(F.array_sort(F.collect_set(column)).alias("added"))


def write_roster_sheets(roster: DataFrame, path: str, banner: tuple[str, str] = ("", "")) -> None:
    """Write each hub's roster as one sheet-shaped CSV file below ``path/hub=<name>``.

    ``roster`` is the all-text roster table (``to_sheet_text`` turns a typed roster into it).
    Two banner rows and the header row come first, then the rows in ``row_seq`` order; cells
    are written exactly, spaces and newlines kept.  The columns a hub added follow the fixed
    ones; a row without one of them leaves its cell out, one with a blank cell writes ``""``.
    A sheet is one file, so each hub is written by one task.
    """
    added = stored(_added_columns(roster))
    width = added.agg(F.max(F.size("added"))).first()[0] or 0
    places = [f"_added_{k}" for k in range(width)]
    columns = [F.get("added", F.lit(k)) for k in range(width)]

    def fixed(order: int, texts: list[str], more: list[Column]) -> DataFrame:
        return added.select("hub", F.lit(order).cast("bigint").alias("_order"),
                           *[F.lit(t).alias(c) for t, c in zip(texts, ROSTER_SHEET_COLUMNS)],
                           *[m.alias(p) for m, p in zip(more, places)])

    def cell(column: Column) -> Column:
        own = F.get("extra", column["place"])
        here = (F.size("extra") > column["place"]) & (F.coalesce(own["header"], F.lit("")) == column["header"])
        return F.when(here, F.coalesce(own["value"], F.lit("")))

    blank, none = [""] * (len(ROSTER_SHEET_COLUMNS) - 1), [F.lit(None).cast("string")] * width
    top = (
        fixed(-2, [banner[0], *blank], none)
        .unionByName(fixed(-1, [banner[1], *blank], none))
        .unionByName(fixed(0, ROSTER_SHEET_COLUMNS, [c["header"] for c in columns]))
    )
    body = roster.join(F.broadcast(added), "hub", "left").select(
        "hub", F.col("row_seq").alias("_order"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ROSTER_SHEET_COLUMNS],
        *[cell(c).alias(p) for c, p in zip(columns, places)],
    )
    # By a hash of the hub: by the hub itself, Spark may take the union's parts for partitioned
    # already and write each of them to a file of its own.
    (
        top.unionByName(body)
        .repartition(int(roster.sparkSession.conf.get("spark.sql.shuffle.partitions")), F.xxhash64("hub"))
        .sortWithinPartitions("hub", "_order")
        .drop("_order")
        .write.partitionBy("hub")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .mode("overwrite")
        .csv(path)
    )
