"""The indicator-panel pipeline as reusable stages.

``PanelStages(spark, root)`` reads the landed tables under ``root`` and exposes
each stage (validated sources, raw panel, filled panel, features, scores) as a
DataFrame built on first use.  Stage boundaries (validated observations, raw
and filled panel, scores) are checkpointed into the shared checkpoint folder:
that cuts lineage, so a lost executor costs one stage rather than the whole
chain, and later queries of the session start from the materialised stage.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.operators import fill, impute, index, models, panel
from tessera.sources import ingest, workbooks
from tessera.session import cut_lineage
from tessera.sources.tables import fingerprint, read_source
from tessera.spec import (
    IndexSpec, PanelSpec, SNAPSHOT_MEASURES, VINTAGE_MEASURES,
)


PANEL_SOURCES = ("indicator_records", "gho_facts", "entity_registry", "workbook_cells",
                 "entity_aliases", "indicator_catalog")


class PanelStages:
    """Stage DataFrames of the indicator panel over the landed tables in ``root``."""

    _sessions: dict = {}

    def __init__(self, spark: SparkSession, root: str, spec: PanelSpec | None = None):
        self.spark = spark
        self.root = root
        self.spec = spec or PanelSpec()

    @classmethod
    def shared(cls, spark: SparkSession, root: str) -> "PanelStages":
        """The session's stages for ``root``, rebuilt when any source file changes.

        The filled panel and the scores are checkpointed in the shared checkpoint
        folder, so queries of one session over the same landed tables reuse them
        (as a dashboard reuses its cached loads) instead of recomputing ingest.
        """
        paths = [posixpath.join(root, f"{name}.parquet") for name in PANEL_SOURCES]
        key = (id(spark), root.rstrip("/"), fingerprint(spark, paths),
               spark.sparkContext.getCheckpointDir())
        stages = cls._sessions.get(key)
        if stages is None:
            cls._sessions = {k: v for k, v in cls._sessions.items() if k[0] == id(spark)}
            stages = cls._sessions[key] = cls(spark, root)
        return stages

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    # -- sources ---------------------------------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        """Entity dimension ``(entity, name, region_id)`` without aggregates."""
        return ingest.registry_entities(self.table("entity_registry"))

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("indicator_catalog")

    @cached_property
    def index_spec(self) -> IndexSpec:
        rows = self.catalog.select("column_name", "pillar", "direction").collect()
        return IndexSpec.from_catalog(rows).restricted_to(self.spec.measures)

    @cached_property
    def paged(self) -> ingest.Validated:
        """Validated paged records (kept rows checkpointed) and their rejects."""
        v = ingest.validate_indicator_records(self.table("indicator_records"), self.entities,
                                              self.catalog)
        return ingest.Validated(cut_lineage(v.kept), v.rejected)

    @cached_property
    def odata(self) -> ingest.Validated:
        v = ingest.validate_gho_facts(self.table("gho_facts"), self.entities, self.catalog)
        return ingest.Validated(cut_lineage(v.kept), v.rejected)

    @cached_property
    def vintage(self) -> DataFrame:
        return cut_lineage(workbooks.vintage_scores(self.table("workbook_cells"),
                                                    self.table("entity_aliases")))

    @cached_property
    def snapshot(self) -> DataFrame:
        return cut_lineage(workbooks.snapshot_scores(self.table("workbook_cells"),
                                                     self.table("entity_aliases")))

    # -- panel -----------------------------------------------------------------
    @cached_property
    def observations(self) -> DataFrame:
        """All valid values in long form ``(entity, year, indicator, value)``."""
        s = self.spec
        return panel.union_observations([
            self.paged.kept,
            self.odata.kept,
            panel.to_long(self.vintage, s, VINTAGE_MEASURES),
            panel.to_long(self.snapshot, s, SNAPSHOT_MEASURES),
        ], s)

    @cached_property
    def panel_raw(self) -> DataFrame:
        return cut_lineage(panel.build_panel(self.observations, self.paged.kept, self.spec))

    @cached_property
    def panel_filled(self) -> DataFrame:
        """Filled, clipped panel, checkpointed: every later stage starts from here."""
        return cut_lineage(fill.fill_and_clip(self.panel_raw, self.spec))

    @cached_property
    def features(self) -> DataFrame:
        """Wide feature matrix (warm-up periods dropped)."""
        return feat.engineer_features(self.panel_filled, self.spec)

    @cached_property
    def scores(self) -> DataFrame:
        """``(entity, year, target_score, pillar_*)`` over every filled panel row."""
        return cut_lineage(index.score_index(self.panel_filled, self.spec, self.index_spec))

    # -- model inputs ----------------------------------------------------------
    @cached_property
    def panel_imputed(self) -> DataFrame:
        """Panel with every gap filled or model-imputed (no nulls), checkpointed."""
        return impute.impute_panel(self.panel_raw, self.spec)

    @cached_property
    def model_features(self) -> DataFrame:
        return cut_lineage(feat.engineer_features(self.panel_imputed, self.spec))

    @cached_property
    def model_scores(self) -> DataFrame:
        return cut_lineage(index.score_index(self.panel_imputed, self.spec, self.index_spec))

    @cached_property
    def model_feature_columns(self) -> list[str]:
        return feat.feature_columns(self.model_features, self.spec)

    @cached_property
    def model_table(self) -> DataFrame:
        """Imputed feature rows with the score label and the assembled feature vector."""
        return models.model_table(self.model_features, self.model_scores, self.spec,
                                  self.model_feature_columns)

    @cached_property
    def feature_periods(self) -> DataFrame:
        return self.features.select(*self.spec.keys)

    @cached_property
    def trend_input(self) -> DataFrame:
        """Scores on feature periods (warm-up dropped) with a non-null score."""
        return (self.scores.join(self.feature_periods, self.spec.keys, "left_semi")
                .where(F.col("target_score").isNotNull())
                .select(*self.spec.keys, "target_score"))
