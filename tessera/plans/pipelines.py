"""End-to-end jobs: the full rebuild and the model refresh.

A rebuild writes every stage table into a run folder named by a fingerprint
of its inputs.  A stage that finished (its ``_SUCCESS`` marker exists) is
read back instead of recomputed, and every later stage is computed from the
written tables, so a run stopped midway and started again resumes where it
stopped and produces the same tables; a rerun over unchanged inputs rewrites
nothing.  Quality gates run between stages and stop the run on failure.
"""

from __future__ import annotations

import hashlib
import posixpath
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera
from tessera.operators import features as feat
from tessera.operators import fill, index, panel, quality
from tessera.session import output_path
from tessera.sources import ingest, workbooks
from tessera.sources.tables import fingerprint, read_landed, read_source
from tessera.spec import IndexSpec, PanelSpec, SNAPSHOT_MEASURES, VINTAGE_MEASURES

SOURCES = ("indicator_records", "gho_facts", "entity_registry", "workbook_cells",
           "entity_aliases", "indicator_catalog")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


class Run:
    """Stage tables of one rebuild, written once and read back on restart."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.computed: list[str] = []

    def stage(self, name: str, build) -> DataFrame:
        path = posixpath.join(self.folder, name)
        if not _exists(self.spark, posixpath.join(path, "_SUCCESS")):
            build().write.mode("overwrite").parquet(path)
            self.computed.append(name)
        return self.spark.read.parquet(path)


def code_version() -> str:
    """A hash of the library's sources: changed code computes its stages anew."""
    sources = sorted(Path(tessera.__file__).parent.rglob("*.py"))
    return hashlib.sha1(b"".join(path.read_bytes() for path in sources)).hexdigest()


def run_folder(spark: SparkSession, root: str, out_root: str | None = None,
               spec: PanelSpec | None = None) -> str:
    """Run folder named by the landed source files, the panel's settings and the code."""
    paths = [posixpath.join(root, f"{s}.parquet") for s in SOURCES]
    known = (fingerprint(spark, paths), spec or PanelSpec(), code_version())
    key = hashlib.sha1(repr(known).encode("utf-8")).hexdigest()[:16]
    return posixpath.join(out_root or output_path(spark, "rebuild"), f"run-{key}")


def refresh_full_rebuild(spark: SparkSession, root: str, out_root: str | None = None,
                         spec: PanelSpec | None = None, report: list | None = None) -> DataFrame:
    """Landed sources -> observations -> panel -> filled panel -> features -> scores.

    Gates: the raw-observation checks before the panel; feature and score checks
    after scoring.  Returns ``entity, year, target_score`` of the score table;
    ``report``, when given, receives the names of the stages this call computed.
    """
    spec = spec or PanelSpec()
    run = Run(spark, run_folder(spark, root, out_root, spec))
    src = {name: read_source(spark, root, name) for name in SOURCES}
    entities = run.stage("dimensions/entities", lambda: ingest.registry_entities(src["entity_registry"]))
    paged = run.stage("observations/paged", lambda: ingest.validate_indicator_records(
        src["indicator_records"], entities, src["indicator_catalog"]).kept)
    run.stage("quarantine/paged", lambda: ingest.validate_indicator_records(
        src["indicator_records"], entities, src["indicator_catalog"]).rejected)
    odata = run.stage("observations/odata", lambda: ingest.validate_gho_facts(
        src["gho_facts"], entities, src["indicator_catalog"]).kept)
    run.stage("quarantine/odata", lambda: ingest.validate_gho_facts(
        src["gho_facts"], entities, src["indicator_catalog"]).rejected)
    vintage = run.stage("observations/vintage", lambda: workbooks.vintage_scores(
        src["workbook_cells"], src["entity_aliases"]))
    snapshot = run.stage("observations/snapshot", lambda: workbooks.snapshot_scores(
        src["workbook_cells"], src["entity_aliases"]))

    landed = quality.check_raw(read_landed(spark, root, "indicator_records")).where("check = 'columns'")
    quality.enforce(landed, "landed records")
    quality.enforce(quality.check_observations(paged), "raw observations")

    obs = panel.union_observations([paged, odata, panel.to_long(vintage, spec, VINTAGE_MEASURES),
                                    panel.to_long(snapshot, spec, SNAPSHOT_MEASURES)], spec)
    raw = run.stage("panel/raw", lambda: panel.build_panel(obs, paged, spec))
    filled = run.stage("panel/filled", lambda: fill.fill_and_clip(raw, spec))
    features = run.stage("features/wide", lambda: feat.engineer_features(filled, spec))
    index_spec = IndexSpec.from_catalog(src["indicator_catalog"].select(
        "column_name", "pillar", "direction").collect()).restricted_to(spec.measures)
    scores = run.stage("scores/index", lambda: index.score_index(filled, spec, index_spec))
    run.stage("features/scored", lambda: index.attach_scores(features, scores, spec))

    quality.enforce(quality.check_features(features, feat.feature_columns(features, spec)), "features")
    quality.enforce(quality.check_scores(scores, spec), "scores")
    if report is not None:
        report.extend(run.computed)
    return scores.select(*spec.keys, "target_score")
