"""Workbook extraction: cells -> header detection -> column roles -> entity rows.

Workbooks arrive as a cell table ``(file, sheet, row, col, text)`` (see
``read_workbook_cells`` for turning ``.xlsx`` files into that table on the
executors).  Aggregates by row, then by file, find each workbook's sheet, header
row and the column holding each role.  This layout, one row per file, is joined
back to the cells, and a pivot grouped by row turns them into records.  So the
rows of one large workbook spread over all tasks, and no workbook is ever
opened on the driver.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_entity_code, parse_decimal
from tessera.spec import SNAPSHOT_YEAR, VINTAGE_FALLBACK_YEAR

# Python kernels of this module run on executors: ship its code with the
# tasks rather than requiring the library to be installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper-cased header names that mark the entity code column of each workbook kind.
VINTAGE_CODE_HEADERS = ("ISO3", "ISO", "CODE", "ISO CODE", "COUNTRY CODE")
SNAPSHOT_CODE_HEADERS = ("ISO", "ISO3", "CODE", "ISO CODE", "ISOCODE")


def coerce_cells(cells: DataFrame) -> DataFrame:
    """Cell text as a number: ``(file, sheet, row, col, value)``; unparsable -> NULL."""
    return cells.select("file", "sheet", "row", "col", parse_decimal(F.col("text")).alias("value"))


def _resolve_entity(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Entity from the code cell if it is well formed, else the exact alias of the name, else null.

    The alias table is a fixed, small lookup, so it is broadcast.
    """
    code = F.upper(F.trim(F.col("code_text")))
    lookup = F.broadcast(aliases.select(F.col("alias").alias("_alias"),
                                        F.col("code").alias("_alias_code")))
    return (rows.join(lookup, F.trim(F.col("country_text")) == F.col("_alias"), "left")
            .withColumn("entity", F.when(is_entity_code(code), code)
                        .otherwise(F.col("_alias_code"))))


def _first_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key: the first by (file, row)."""
    first = F.min_by(F.struct(*values), F.struct("file", "row"))
    return df.groupBy(*keys).agg(first.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v)
                                                                    for v in values])


def _with_layout(cells: DataFrame, names_header: Column, default_header_row: int,
                 roles: dict[str, Column]) -> DataFrame:
    """The cells below the header of each file's first sheet, with what ``roles`` found in the header row.

    ``names_header`` and ``roles`` are aggregates over the cells of one row.  The
    header is the first row that ``names_header`` holds for, else the default row.
    """
    fit = (F.when(F.col("_named"), 0).when(F.col("row") == default_header_row, 1).otherwise(2))
    found = F.struct(F.col("sheet"), F.col("row").alias("header_row"), fit.alias("_fit"), *roles)
    layout = (cells.groupBy("file", "sheet", "row")
              .agg(names_header.alias("_named"), *[role.alias(name) for name, role in roles.items()])
              .groupBy("file").agg(F.min_by(found, F.struct("sheet", fit, "row")).alias("_layout"))
              .select("file", "_layout.*").where("_fit < 2").drop("_fit"))
    return cells.join(layout, ["file", "sheet"]).where(F.col("row") > F.col("header_row"))


def _pivot_roles(data: DataFrame, role_cols: list[str], extra=()) -> DataFrame:
    """One row per (file, row) with the text of each role column."""
    aggs = [F.max(F.when(F.col("col") == F.col(r), F.col("text"))).alias(f"{r[:-4]}_text")
            for r in role_cols]
    aggs += [F.any_value(c).alias(c) for c in extra]
    return data.groupBy("file", "row").agg(*aggs)


def _leftmost(cond: Column) -> Column:
    """Leftmost column of a row whose text meets ``cond``."""
    return F.min(F.when(cond, F.col("col")))


def vintage_rows(cells: DataFrame, aliases: DataFrame,
                 file_prefix: str = "dev_annex_", sheet_hint: str = "HDI",
                 header_token: str = "country", default_header_row: int = 4,
                 fallback_year: int = VINTAGE_FALLBACK_YEAR) -> DataFrame:
    """The data rows of annex workbooks: their cells' texts, the year and the entity (null if unknown).

    Per file: the first sheet (by name) whose upper-cased name contains the hint;
    the header row is the first row with a cell containing ``country`` (else row 4);
    the value column is the greatest all-digit year header in 2000..2030, which
    gives the year, else the first header containing ``hdi`` (year 2022).
    """
    sheets = cells.where(F.col("file").startswith(file_prefix) & F.upper("sheet").contains(sheet_hint.upper()))
    name = F.trim(F.col("text"))
    digits = F.when(name.rlike(r"^[0-9]+\z"), name.try_cast("int"))
    body = _with_layout(sheets, F.bool_or(F.lower("text").contains(header_token)), default_header_row, {
        "country_col": _leftmost(F.lower(name).contains("country")),
        "code_col": _leftmost(F.upper(name).isin(*VINTAGE_CODE_HEADERS)),
        "_newest": F.max(F.when(digits.between(2000, 2030),
                                F.struct(digits.alias("year"), (-F.col("col")).alias("neg_col")))),
        "_hdi_col": _leftmost(F.lower(name).contains("hdi")),
    }).withColumns({
        "value_col": F.coalesce(-F.col("_newest.neg_col"), F.col("_hdi_col")),
        "year": F.coalesce(F.col("_newest.year"), F.lit(fallback_year)),
    })
    data = _pivot_roles(body, ["country_col", "code_col", "value_col"], extra=("year",))
    return _resolve_entity(data, aliases)


def vintage_scores(cells: DataFrame, aliases: DataFrame, **layout) -> DataFrame:
    """Latest-vintage development index per entity: ``(entity, year, hdi_score, file)``.

    ``layout`` takes the settings of ``vintage_rows``.
    """
    resolved = (vintage_rows(cells, aliases, **layout).where(F.col("entity").isNotNull())
                .withColumn("hdi_score", parse_decimal(F.col("value_text"))))
    return _first_per_key(resolved, ["entity", "year"], ["hdi_score", "file"]).select(
        "entity", F.col("year").cast("int").alias("year"), "hdi_score", "file")


# Snapshot score columns: output name and the substrings its header must contain.
SNAPSHOT_SCORES = (
    ("epi_score", ("epi", "score")),
    ("air_quality_score", ("air",)),
    ("ecosystem_vitality_score", ("ecosystem",)),
    ("water_sanitation_score", ("water",)),
)


def snapshot_rows(cells: DataFrame, aliases: DataFrame, file_prefix: str = "env_snapshot_") -> DataFrame:
    """The data rows of snapshot workbooks: their cells' texts and the entity (null if unknown).

    Per file: the single data sheet (the first by name), header in row 0; each
    role is the leftmost header matching it.
    """
    low = F.lower(F.trim(F.col("text")))

    def contains_all(tokens):
        cond = F.lit(True)
        for t in tokens:
            cond = cond & low.contains(t)
        return cond

    roles = {"code_col": _leftmost(F.upper(F.trim(F.col("text"))).isin(*SNAPSHOT_CODE_HEADERS)),
             "country_col": _leftmost(low.contains("country"))}
    roles.update({f"{out}_col": _leftmost(contains_all(tokens)) for out, tokens in SNAPSHOT_SCORES})
    body = _with_layout(cells.where(F.col("file").startswith(file_prefix)), F.lit(False), 0, roles)
    return _resolve_entity(_pivot_roles(body, list(roles)), aliases)


def snapshot_scores(cells: DataFrame, aliases: DataFrame,
                    file_prefix: str = "env_snapshot_", year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Environmental snapshot scores per entity, stamped with ``year``, and the file they came from."""
    resolved = snapshot_rows(cells, aliases, file_prefix).where(F.col("entity").isNotNull())
    scores = [out for out, _ in SNAPSHOT_SCORES]
    resolved = resolved.withColumns({out: parse_decimal(F.col(f"{out}_text")) for out in scores})
    return (_first_per_key(resolved, ["entity"], [*scores, "file"])
            .select("entity", F.lit(year).cast("int").alias("year"), *scores, "file"))


# --- .xlsx files to cells, parsed inside executor tasks ----------------------------

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships"}
_REL = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    idx = 0
    for ch in letters:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _xlsx_cells(name: str, content: bytes):
    """Yield ``(file, sheet, row, col, text)`` for every non-empty cell of a workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{{{_REL}}}Relationship")}
        for sheet in book.find("m:sheets", _NS).findall("m:sheet", _NS):
            target = targets[sheet.get(f"{{{_NS['r']}}}id")].lstrip("/")
            path = target if target.startswith("xl/") else "xl/" + target
            root = ET.fromstring(zf.read(path))
            for row in root.iter(f"{{{_NS['m']}}}row"):
                for c in row.findall("m:c", _NS):
                    ref = c.get("r")
                    kind = c.get("t")
                    if kind == "inlineStr":
                        node = c.find("m:is", _NS)
                        text = "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))
                    else:
                        v = c.find("m:v", _NS)
                        if v is None or v.text is None:
                            continue
                        text = shared[int(v.text)] if kind == "s" else v.text
                    if text == "":
                        continue
                    yield (name, sheet.get("name"), int(re.search(r"\d+", ref).group(0)) - 1,
                           _column_index(ref), text)


CELL_SCHEMA = "file string, sheet string, row int, col int, text string"


def read_workbook_cells(spark: SparkSession, path_glob: str) -> DataFrame:
    """Read ``.xlsx`` workbooks into the cell table, one frame per file.

    Files are loaded with the ``binaryFile`` source and parsed by ``mapInPandas``
    with the standard library zip and XML readers, so parsing runs on executors.
    """
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def parse(batches):
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                yield pd.DataFrame(_xlsx_cells(path.rsplit("/", 1)[-1], bytes(content)),
                                   columns=["file", "sheet", "row", "col", "text"])

    return files.mapInPandas(parse, CELL_SCHEMA)
