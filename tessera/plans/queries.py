"""Named queries over a folder of landed tables.

Every function takes ``(spark, root)`` where ``root`` holds the landed tables
as ``<name>.parquet`` and returns a DataFrame.  Queries whose job is to
produce a table (ingest, panel, features, scores, forecasts) write it under
the session's output folder (``spark.tessera.output.dir``, else the
warehouse) and return what was written.
"""

from __future__ import annotations

import hashlib
import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import is_nation_code
from tessera.operators import attribution, index, panel
from tessera.operators import impute, models, quality, ranking, routes, sketches, tree_shap
from tessera.operators import contributions, history, increments, journeys, pages, releases, sensitivity
from tessera.operators import features as feat
from tessera.operators.fill import fill_and_clip, fill_within_entity
from tessera.plans import pipelines
from tessera.plans.stages import PanelStages
from tessera.session import cut_lineage, output_path
from tessera.sources import ingest, tables
from tessera.sources.tables import read_landed, read_source, write_table
from tessera.sources.unresolved import unresolved_entities as unresolved
from tessera.sources.workbooks import coerce_cells
from tessera.streaming import current_values, landing_volume
from tessera.spec import PILLAR_WEIGHTS, SNAPSHOT_MEASURES, VINTAGE_MEASURES

SPEC_WEIGHTS = {f"pillar_{k}": v for k, v in PILLAR_WEIGHTS.items()}
# Caller weights of the dashboard rescoring example (pillar columns).
DASHBOARD_WEIGHTS = {"pillar_health": 1.0, "pillar_economy": 1.0, "pillar_education": 0.0,
                     "pillar_environment": 3.0, "pillar_safety_infra": 1.0}
# When the earlier release of the index that ``compare_releases`` looks back to was built (UTC).
EARLIER_RELEASE = "2025-01-01 00:00:00"


def _stages(spark: SparkSession, root: str) -> PanelStages:
    return PanelStages.shared(spark, root)


def _root_key(root: str) -> str:
    """A stable folder key for outputs derived from one set of landed tables."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def _write_and_read(spark: SparkSession, root: str, name: str, df: DataFrame,
                    partition_by: list[str] | None = None) -> DataFrame:
    path = output_path(spark, posixpath.join(_root_key(root), name))
    write_table(df, path, partition_by)
    return spark.read.parquet(path)


# -- sources --------------------------------------------------------------------------

def ingest_indicator_records(spark, root):
    """Validated paged records as typed long observations; rejects quarantined."""
    st = _stages(spark, root)
    _write_and_read(spark, root, "quarantine/indicator_records", st.paged.rejected)
    return _write_and_read(spark, root, "observations/paged", st.paged.kept)


def ingest_gho_facts(spark, root):
    """Validated OData facts per fact (breakdowns kept); rejects quarantined."""
    st = _stages(spark, root)
    _write_and_read(spark, root, "quarantine/gho_facts", st.odata.rejected)
    return _write_and_read(spark, root, "observations/odata", st.odata.kept.drop("date_modified"))


def ingest_entity_registry(spark, root):
    """Entity dimension without aggregates."""
    return _write_and_read(spark, root, "dimensions/entities", _stages(spark, root).entities)


def ingest_vintage_workbook(spark, root):
    return _stages(spark, root).vintage.drop("file")


def ingest_snapshot_workbook(spark, root):
    return _stages(spark, root).snapshot.drop("file")


def coerce_numeric(spark, root):
    return coerce_cells(read_source(spark, root, "workbook_cells"))


def filter_scope(spark, root):
    """Validated records of registry nations in 2010..2020."""
    st = _stages(spark, root)
    allow = st.entities.where(is_nation_code(F.col("entity")))
    return (panel.filter_scope(st.paged.kept, allow, 2010, 2020, st.spec)
            .select("record_id", "entity", "indicator", "year", "value"))


def observation_history(spark, root):
    """Every value an indicator ever had, with the time span in which it was current; written."""
    st = _stages(spark, root)
    return _write_and_read(spark, root, "observations/history", history.observation_history(st.paged.kept, st.spec))


def _stream_paths(spark, root, name, progress):
    """Table, stream progress and quarantine folders of one streaming job.

    The progress checkpoints lie beside the table they feed, so they can only
    move or be reset together.
    """
    key = output_path(spark, posixpath.join(_root_key(root), name))
    return (posixpath.join(key, "table"), posixpath.join(key, "_progress", progress),
            posixpath.join(key, "quarantine"))


def stream_current_values(spark, root):
    """Current values maintained by a restartable stream over the landed record files."""
    st = _stages(spark, root)
    folder, pattern, progress = current_values.landed_files(spark, root)
    paths = _stream_paths(spark, root, "stream_current_values", progress)
    out = current_values.run_current_values(spark, folder, st.entities, st.catalog, *paths, pattern=pattern)
    return out.select("entity", "indicator", "year", "value", "fetched_at", "record_id")


def stream_landing_volume(spark, root):
    """Records landed per indicator and day, counted by a restartable stream."""
    folder, pattern, progress = current_values.landed_files(spark, root)
    table, ckpt, _ = _stream_paths(spark, root, "stream_landing_volume", progress)
    return landing_volume.run_landing_volume(spark, folder, table, ckpt, pattern=pattern)


def filter_coverage(spark, root):
    st = _stages(spark, root)
    return panel.filter_coverage(st.paged.kept, st.spec)


def observed_entity_names(spark, root):
    st = _stages(spark, root)
    return ingest.observed_entity_names(st.entities, st.paged.kept)


def source_coverage_report(spark, root):
    st = _stages(spark, root)
    return panel.source_coverage({"paged": st.paged.kept, "odata": st.odata.kept,
                                  "vintage": st.vintage, "snapshot": st.snapshot},
                                 st.paged.kept)


def unresolved_entities(spark, root):
    """Which codes and names in the sources match no entity, and which one may be meant?"""
    return unresolved(*[read_source(spark, root, name) for name in (
        "indicator_records", "gho_facts", "workbook_cells", "entity_registry", "entity_aliases")],
        _stages(spark, root).entities)


def indicator_freshness(spark, root):
    """How recent is each source's latest year of an indicator, and how late did it land?"""
    st = _stages(spark, root)
    columns = ["source", "indicator", "year", "landed_at"]
    parts = [st.paged.kept.withColumns({"source": F.lit("paged"), "landed_at": F.col("fetched_at")}),
             st.odata.kept.withColumns({"source": F.lit("odata"), "landed_at": F.col("date_modified")})]
    files = read_source(spark, root, "workbook_files").groupBy("file").agg(F.min("landed_at").alias("landed_at"))
    for source, scores, measures in (("vintage", st.vintage, VINTAGE_MEASURES),
                                     ("snapshot", st.snapshot, SNAPSHOT_MEASURES)):
        values = scores.unpivot(["file", "year"], list(measures), "indicator", "value").where("value is not null")
        parts.append(values.select("file", "year", "indicator").distinct().join(files, "file", "left")
                     .withColumn("source", F.lit(source)))
    return panel.indicator_freshness(reduce(DataFrame.unionByName, [part.select(*columns) for part in parts]),
                                     st.catalog)


def approx_entities_per_indicator(spark, root):
    return sketches.approx_distinct_per_group(_stages(spark, root).paged.kept, "indicator", "entity")


def approx_indicator_quantiles(spark, root):
    return sketches.approx_quantiles_per_group(_stages(spark, root).paged.kept, "indicator", "value")


def refresh_full_rebuild(spark, root):
    """Gated, restartable rebuild from landed sources to the score table."""
    return pipelines.refresh_full_rebuild(spark, root, output_path(spark, posixpath.join(
        _root_key(root), "rebuild")))


# -- panel, features, index -----------------------------------------------------------

def build_panel_raw(spark, root):
    """Dense raw panel (written), with its missingness profile written beside it."""
    st = _stages(spark, root)
    written = _write_and_read(spark, root, "panel/raw", st.panel_raw)
    _write_and_read(spark, root, "panel/raw_missingness", panel.missingness_profile(written, st.spec))
    return written


def missingness_profile(spark, root):
    st = _stages(spark, root)
    return panel.missingness_profile(st.panel_raw, st.spec)


def fill_and_clip_panel(spark, root):
    return _stages(spark, root).panel_filled


def impute_panel(spark, root):
    """Fill, impute remaining gaps by chained Bayesian ridge, clip; fails if nulls remain."""
    st = _stages(spark, root)
    return impute.impute_panel(st.panel_raw, st.spec)


def impute_forward_only(spark, root):
    st = _stages(spark, root)
    filled = fill_within_entity(st.panel_raw, st.spec, backward=False)
    return filled.select("entity", "year", "life_expectancy", "gdp_per_capita_ppp", "hdi_score")


def engineer_features(spark, root):
    """Long feature table (written wide, returned long)."""
    st = _stages(spark, root)
    wide = _write_and_read(spark, root, "features/wide", st.features)
    return feat.features_long(wide, st.spec, feat.feature_columns(st.features, st.spec))


def one_hot_entity(spark, root):
    st = _stages(spark, root)
    return feat.one_hot_entity(st.panel_filled.select("entity", "year"), st.spec)


def score_index(spark, root):
    """Scores for every panel row; writes the score table and the scored feature table."""
    st = _stages(spark, root)
    scores = _write_and_read(spark, root, "scores/index", st.scores)
    _write_and_read(spark, root, "features/scored", index.attach_scores(st.features, scores, st.spec))
    return scores


def reweight_scores(spark, root):
    st = _stages(spark, root)
    return index.reweight_scores(st.scores, st.spec, DASHBOARD_WEIGHTS)


def score_sanity(spark, root):
    st = _stages(spark, root)
    return index.score_sanity(st.scores, st.spec)


def pillar_rollup_by_region(spark, root):
    """Mean latest score by registry region and nation, with region and grand totals."""
    st = _stages(spark, root)
    latest = ranking.at_latest(st.scores, st.spec).select(
        "entity", "target_score", F.substring("entity", 1, 3).alias("nation"))
    regions = st.entities.select(F.col("entity").alias("nation"), "region_id")
    rows = latest.join(regions, "nation", "left")
    rolled = rows.rollup("region_id", "nation").agg(
        F.avg("target_score").alias("mean_score"), F.count(F.lit(1)).alias("n"),
        F.grouping("region_id").alias("_gr"), F.grouping("nation").alias("_gn"))
    level = (F.when(F.col("_gr") == 1, "all").when(F.col("_gn") == 1, "region").otherwise("nation"))
    return rolled.select(level.alias("level"), "region_id", "nation", "mean_score", "n")


# -- rankings -------------------------------------------------------------------------

def rank_latest(spark, root):
    st = _stages(spark, root)
    return ranking.rank_latest(st.scores, st.entities, st.spec)


def top_bottom(spark, root):
    st = _stages(spark, root)
    return ranking.top_bottom(ranking.rank_latest(st.scores, st.entities, st.spec), st.spec)


def entity_scorecard(spark, root):
    st = _stages(spark, root)
    ranked = ranking.rank_latest(st.scores, st.entities, st.spec)
    return ranking.entity_scorecard(st.scores, ranked, st.spec)


def pillar_breakdown(spark, root):
    st = _stages(spark, root)
    return ranking.pillar_breakdown(st.scores, st.spec)


def compare_entities(spark, root):
    st = _stages(spark, root)
    ranked = ranking.rank_latest(st.scores, st.entities, st.spec)
    pairs = ranking.ring_pairs(ranking.nations(ranked, st.spec), st.spec)
    return ranking.compare_entities(pairs, ranked, ranking.pillar_breakdown(st.scores, st.spec), st.spec)


def score_history(spark, root):
    st = _stages(spark, root)
    return ranking.score_history(ranking.nations(st.scores, st.spec), st.entities, st.spec)


def entity_rank_mobility(spark, root):
    """How far did each entity climb or fall from its first to its last scored year, and in one year?"""
    st = _stages(spark, root)
    return ranking.rank_mobility(st.scores, st.spec)


def compare_releases(spark, root, released=EARLIER_RELEASE):
    """What have the records landed since an earlier release changed in every entity's score and rank?"""
    st = _stages(spark, root)
    landed = F.col("fetched_at") < F.lit(released).cast("timestamp_ntz")
    paged = st.paged.kept.select(*st.spec.keys, "indicator", "value", F.lit(True).alias("anchor"), landed.alias("earlier"))
    others = [st.odata.kept, panel.to_long(st.vintage, st.spec, VINTAGE_MEASURES),
              panel.to_long(st.snapshot, st.spec, SNAPSHOT_MEASURES)]
    others = panel.union_observations(others, st.spec).select("*", F.lit(False).alias("anchor"), F.lit(True).alias("earlier"))
    return releases.compare_releases(paged.unionByName(others), st.entities, st.spec, st.index_spec)


def refresh_incremental(spark, root, released=EARLIER_RELEASE):
    """Panel and scores of an earlier release, brought up to date from the records landed since.

    The second run takes the stored sums of the first and reads only newer records.
    It never changes what it starts from, so it can be stopped and repeated.
    """
    new = F.col("fetched_at") >= F.lit(released).cast("timestamp_ntz")
    _release_from(spark, root, "refresh/release", ~new)
    taken = _release_from(spark, root, "refresh/update", new, since="refresh/release")
    counts = taken.groupBy("entity", "year").agg(F.sum("n").alias("new_records"))
    scores = spark.read.parquet(output_path(spark, posixpath.join(_root_key(root), "refresh/update/scores")))
    return scores.join(counts, ["entity", "year"], "left").select(
        "entity", "year", "target_score", F.coalesce("new_records", F.lit(0)).alias("new_records"))


def _release_from(spark, root, name, landed, since=None):
    """Write sums, panel and scores of the records that ``landed`` selects, on top of the sums of ``since``.

    Returns the sums of the selected records alone.
    """
    st = _stages(spark, root)
    valid = ingest.validate_indicator_records(st.table("indicator_records").where(landed), st.entities, st.catalog)
    _write_and_read(spark, root, f"{name}/quarantine", valid.rejected)
    taken = _write_and_read(spark, root, f"{name}/sums", increments.value_sums(valid.kept, st.spec))
    known = taken
    if since:
        known = taken.unionByName(spark.read.parquet(output_path(spark, posixpath.join(_root_key(root), since, "sums"))))
    others = panel.union_observations([st.odata.kept, panel.to_long(st.vintage, st.spec, VINTAGE_MEASURES),
                                       panel.to_long(st.snapshot, st.spec, SNAPSHOT_MEASURES)], st.spec)
    rows = increments.panel_from_sums(known, increments.value_sums(others, st.spec), st.spec)
    rows = _write_and_read(spark, root, f"{name}/panel", fill_and_clip(rows, st.spec))
    _write_and_read(spark, root, f"{name}/scores", index.score_index(rows, st.spec, st.index_spec))
    return taken


def explain_score_change(spark, root):
    """Which indicators caused every entity's score change from year to year?"""
    st = _stages(spark, root)
    return contributions.explain_score_change(st.panel_filled, st.panel_raw, st.spec, st.index_spec)


def improvement_levers(spark, root):
    """How far would an entity climb if a weak indicator reached the median?"""
    st = _stages(spark, root)
    return contributions.improvement_levers(st.panel_filled, st.scores, st.spec, st.index_spec)


def weight_sensitivity(spark, root):
    """How far does each entity's latest rank depend on the pillar weights?"""
    st = _stages(spark, root)
    return sensitivity.weight_sensitivity(ranking.at_latest(st.scores, st.spec), st.spec, list(SPEC_WEIGHTS))


def explore_panel(spark, root):
    """The filled panel of the busiest nation, name first; exported as CSV, with its row count beside it."""
    st = _stages(spark, root)
    candidates = ranking.nations(st.panel_filled.select("entity").distinct(), st.spec)
    chosen = panel.busiest_entity(read_source(spark, root, "indicator_records"), candidates)
    rows = ranking.with_names(st.panel_filled.join(chosen, "entity", "left_semi"), st.entities, st.spec)
    rows = rows.select("name", "entity", "year", *st.spec.measures)
    path = output_path(spark, posixpath.join(_root_key(root), "exports/explore_panel"))
    rows.repartition(1).write.mode("overwrite").option("header", True).csv(path)  # one entity's years
    write_table(rows.agg(F.count("*").alias("n_rows")), f"{path}_rows")
    return rows.select("name", "entity", "year", "life_expectancy")


def dashboard_reweighted_ranking(spark, root):
    """Rescore over all years, keep 2005..2015, rank at the range's last year."""
    st = _stages(spark, root)
    rescored = index.reweight_scores(st.scores, st.spec, DASHBOARD_WEIGHTS)
    in_range = rescored.where(F.col("year").between(2005, 2015))
    last = in_range.where(F.col("year") == ranking.latest_period(in_range, st.spec))
    return ranking.rank_by(last, "score", st.spec).select("entity", "score", "rank")


# -- forecasts ------------------------------------------------------------------------


# -- validation and attribution -------------------------------------------------------


def _additive(st):
    return attribution.additive_attributions(st.scores, st.spec, SPEC_WEIGHTS)


def check_additivity(spark, root):
    st = _stages(spark, root)
    return attribution.check_additivity(_additive(st), st.spec)


def global_importance(spark, root):
    return attribution.global_importance(_additive(_stages(spark, root)))


def attribution_waterfall(spark, root):
    st = _stages(spark, root)
    return attribution.attribution_waterfall(_additive(st), st.spec)


def attribution_dependence(spark, root):
    st = _stages(spark, root)
    return attribution.attribution_dependence(_additive(st), st.spec)


def entity_drivers(spark, root):
    st = _stages(spark, root)
    return attribution.entity_drivers(_additive(st), st.spec)


# -- models -----------------------------------------------------------------------------

# Parameters of the single fits (no search): a short, early-stopped boosting run
# and a moderate forest.
FIT_BOOSTING = {"n_estimators": 50, "max_depth": 5, "learning_rate": 0.1, "subsample": 1.0,
                "colsample_bytree": "all", "min_child_weight": 1}
FIT_FOREST = {"n_estimators": 100, "max_depth": 8, "min_samples_split": 2, "min_samples_leaf": 1,
              "max_features": "sqrt"}
# Where the features that models are trained on are stored among a folder's outputs.
MODEL_FEATURES = "features/model"


def _with_validation_flag(table, folds, spec):
    """Training rows with the last fold's validation periods flagged for early stopping."""
    last = folds.agg(F.max("fold")).first()[0]
    val = folds.where((F.col("fold") == last) & (F.col("role") == "validate")).select(spec.period)
    train, _ = models.split_rows(table, spec)
    flag = F.col(spec.period).isin([r[0] for r in val.collect()])
    return train.withColumn("_is_val", flag)


def _boosting_rounds(table, folds, spec):
    """Boosting parameters with the number of rounds that served the last fold best."""
    stopped = models.fit(models.boosted_trees(FIT_BOOSTING, validation_col="_is_val"),
                         _with_validation_flag(table, folds, spec))
    return FIT_BOOSTING | {"n_estimators": stopped.getNumTrees}


def _fit_boosted(table, folds, spec):
    """Boosted trees over all training years."""
    train, _ = models.split_rows(table, spec)
    return models.fit(models.boosted_trees(_boosting_rounds(table, folds, spec)), train)


def _predictions(model, table, spec):
    split = F.when(F.col(spec.period) <= 2019, "train").otherwise("test")
    return model.transform(table).select(*spec.keys, split.alias("split"), models.LABEL, "prediction")


def _base_models(table, folds, spec):
    """Both tree models fitted on all training years, and their held-out metrics."""
    train, test = models.split_rows(table, spec)
    gbt = _fit_boosted(table, folds, spec)
    forest = models.fit(models.random_forest(FIT_FOREST), train)
    metrics = (models.held_out_metrics(gbt, test, "boosted")
               .unionByName(models.held_out_metrics(forest, test, "forest")))
    return {"boosted": gbt, "forest": forest}, cut_lineage(metrics)


def _write_model_features(spark, root):
    """Store the imputed features with their scores, for jobs that retrain without the landed sources."""
    st = _stages(spark, root)
    label = st.model_scores.select(*st.spec.keys, models.LABEL)
    return _write_and_read(spark, root, MODEL_FEATURES, st.model_features.join(label, st.spec.keys))


# -- quality gates --------------------------------------------------------------------

def check_raw(spark, root):
    """The gate over the landed records, with the columns that their files really have."""
    return quality.check_raw(read_landed(spark, root, "indicator_records"))


def check_features(spark, root):
    st = _stages(spark, root)
    return quality.check_features(st.features, feat.feature_columns(st.features, st.spec))


def check_scores(spark, root):
    st = _stages(spark, root)
    return quality.check_scores(st.scores, st.spec)


# -- profiles and routes --------------------------------------------------------------

def _profiles(spark, root):
    return read_source(spark, root, "profiles")


def default_routes(spark, root):
    return routes.default_routes(_profiles(spark, root))


def enrich_routes(spark, root):
    return routes.enrich_routes(routes.route_edges(_profiles(spark, root)))


def top_routes(spark, root):
    return routes.top_routes(enrich_routes(spark, root), 5, "value")


def best_route_between(spark, root):
    return routes.best_route_between(enrich_routes(spark, root))


def fastest_journeys(spark, root):
    """How fast does one get from the best-connected entity to every other, changes allowed?"""
    legs = journeys.usable_legs(routes.route_edges(_profiles(spark, root)))
    return journeys.fastest_journeys(legs, journeys.best_connected(legs))
