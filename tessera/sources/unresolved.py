"""Codes and names in the sources that lead to no entity, with the entity they may mean."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.workbooks import snapshot_rows, vintage_rows


def _text(column: str) -> Column:
    """The trimmed text; null is empty."""
    return F.trim(F.coalesce(F.col(column), F.lit("")))


def _alike(text: Column) -> Column:
    return F.lower(F.trim(text))


def _suggestions(entities: DataFrame, column: str, key: str) -> DataFrame:
    """Per normalised text: how many entities have it in ``column``, and the only one if it is one."""
    return (entities.where(F.trim(column) != "").groupBy(_alike(F.col(column)).alias(key))
            .agg(F.when(F.count("*") == 1, F.min("entity")).alias(f"{key}_entity"), F.lit(True).alias(f"{key}_known")))


def unresolved_entities(records: DataFrame, facts: DataFrame, cells: DataFrame, registry: DataFrame,
                        aliases: DataFrame, entities: DataFrame) -> DataFrame:
    """(source, code, name, rows, suggested) for every code and name that leads to no entity.

    Paged records count once per ``record_id``.  ``suggested`` is the only entity
    whose code equals the code but for case and spaces; if no entity's does, the
    only one whose name equals the name in that way.  Two or more candidates
    suggest nothing.  Rows with neither code nor name are left out.

    Each source is first counted per code and name, so only distinct pairs meet
    the registry.
    """
    sources = {
        "paged": records.dropDuplicates(["record_id"]).select(
            _text("countryiso3code").alias("code"), _text("country_value").alias("name")),
        "odata": facts.where("spatial_dim_type = 'COUNTRY'").select(
            F.coalesce("spatial_dim", F.lit("")).alias("code"), F.lit("").alias("name")),
        **{source: rows.where("entity is null").select(_text("code_text").alias("code"), _text("country_text").alias("name"))
           for source, rows in (("vintage", vintage_rows(cells, aliases)), ("snapshot", snapshot_rows(cells, aliases)))},
    }
    counted = reduce(DataFrame.unionByName, [
        rows.groupBy("code", "name").agg(F.count("*").alias("rows")).withColumn("source", F.lit(source))
        for source, rows in sources.items()]).where("code <> '' or name <> ''")
    registered = registry.select(F.trim("id").alias("code")).distinct().withColumn("registered", F.lit(True))
    unknown = (counted.join(registered, "code", "left")
               .where("registered is null or source in ('vintage', 'snapshot')").drop("registered"))
    return (unknown.withColumns({"by_code": _alike(F.col("code")), "by_name": _alike(F.col("name"))})
            .join(_suggestions(entities, "entity", "by_code"), "by_code", "left")
            .join(_suggestions(entities, "name", "by_name"), "by_name", "left")
            .select("source", "code", "name", "rows",
                    F.when(F.col("by_code_known"), F.col("by_code_entity")).otherwise(F.col("by_name_entity"))
                    .alias("suggested")))
