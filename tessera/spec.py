"""Panel roles and index definitions.

Operators take column names and constants as arguments; the values here are
only defaults for the indicator panel (entities by calendar year).
"""

from __future__ import annotations

from dataclasses import dataclass, field

ENTITY = "entity"
PERIOD = "year"

# Panel measure columns in panel order: 13 paged indicators, 3 OData
# indicators, the vintage development index and 4 snapshot scores.
PAGED_MEASURES = (
    "life_expectancy", "infant_mortality", "healthcare_spend_per_capita",
    "hospital_beds_per_1000", "gdp_per_capita_ppp", "unemployment_rate",
    "gni_per_capita_ppp", "education_spend_pct_gdp", "co2_emissions_per_capita",
    "electricity_access_pct", "internet_users_pct", "urban_population_pct",
    "homicide_rate_per_100k",
)
ODATA_MEASURES = ("uhc_service_coverage_index", "financial_hardship_pct", "tb_incidence_per_100k")
VINTAGE_MEASURES = ("hdi_score",)
SNAPSHOT_MEASURES = ("epi_score", "air_quality_score", "ecosystem_vitality_score",
                     "water_sanitation_score")
PANEL_MEASURES = PAGED_MEASURES + ODATA_MEASURES + VINTAGE_MEASURES + SNAPSHOT_MEASURES

# Panel period range (inclusive) and the year snapshots are stamped with.
FIRST_YEAR = 2000
LAST_YEAR = 2024
SNAPSHOT_YEAR = 2024
VINTAGE_FALLBACK_YEAR = 2022

# Substrings that mark a measure as a rate-like quantity floored at zero.
NONNEGATIVE_TOKENS = ("rate", "pct", "score", "index", "access", "spend", "gdp", "gni",
                      "mortality", "expectancy", "beds", "incidence")

# Default pillar weights of the composite index (they sum to one).
PILLAR_WEIGHTS = {"health": 0.30, "economy": 0.25, "environment": 0.20,
                  "education": 0.15, "safety_infra": 0.10}
PILLAR_ORDER = ("health", "economy", "education", "environment", "safety_infra")

# Growth-rate features and named interaction features of the feature table.
RATE_OF_CHANGE_MEASURES = ("air_quality_score", "gdp_per_capita_ppp", "life_expectancy",
                           "internet_users_pct", "epi_score", "hdi_score")
INTERACTIONS = (
    ("interact_health_spend_x_life_exp", "healthcare_spend_per_capita", "life_expectancy"),
    ("interact_edu_spend_x_hdi", "education_spend_pct_gdp", "hdi_score"),
    ("interact_co2_x_epi_air", "co2_emissions_per_capita", "air_quality_score"),
)
TREND_ORIGIN = 2000

# Time-aware validation defaults.
TRAIN_END = 2019
TEST_START = 2020
N_FOLDS = 5
FORECAST_HOLDOUT_START = 2022
FORECAST_HORIZON = 5
BOOTSTRAP_RESAMPLES = 200
SEED = 42


@dataclass(frozen=True)
class PanelSpec:
    """Roles of a panel: the entity key, the integer period and the measures."""

    entity: str = ENTITY
    period: str = PERIOD
    measures: tuple[str, ...] = PANEL_MEASURES

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.period]

    def with_measures(self, measures) -> "PanelSpec":
        return PanelSpec(self.entity, self.period, tuple(measures))


@dataclass(frozen=True)
class Pillar:
    name: str
    positives: tuple[str, ...] = ()
    negatives: tuple[str, ...] = ()

    @property
    def components(self) -> tuple[str, ...]:
        return self.positives + self.negatives


@dataclass(frozen=True)
class IndexSpec:
    """A weighted composite index: pillars of positive and negative indicators."""

    pillars: tuple[Pillar, ...]
    weights: dict = field(default_factory=lambda: dict(PILLAR_WEIGHTS))

    @staticmethod
    def from_catalog(rows, weights: dict | None = None,
                     pillar_order=PILLAR_ORDER) -> "IndexSpec":
        """Build from catalog rows with ``column_name``, ``pillar`` and ``direction``.

        The catalog is a small fixed dimension, so its rows are read on the driver.
        """
        pos: dict[str, list[str]] = {p: [] for p in pillar_order}
        neg: dict[str, list[str]] = {p: [] for p in pillar_order}
        for r in rows:
            if r["pillar"] not in pos:
                continue
            if r["direction"] == "positive":
                pos[r["pillar"]].append(r["column_name"])
            elif r["direction"] == "negative":
                neg[r["pillar"]].append(r["column_name"])
        pillars = tuple(Pillar(p, tuple(pos[p]), tuple(neg[p])) for p in pillar_order)
        return IndexSpec(pillars, dict(weights if weights is not None else PILLAR_WEIGHTS))

    def restricted_to(self, available) -> "IndexSpec":
        """Drop indicators that are not columns of the panel (absent ones are skipped)."""
        avail = set(available)
        return IndexSpec(tuple(Pillar(p.name, tuple(c for c in p.positives if c in avail),
                                      tuple(c for c in p.negatives if c in avail))
                               for p in self.pillars), self.weights)

    @property
    def indicators(self) -> list[str]:
        seen: list[str] = []
        for p in self.pillars:
            for c in p.components:
                if c not in seen:
                    seen.append(c)
        return seen

    @property
    def pillar_columns(self) -> list[str]:
        return [f"pillar_{p.name}" for p in self.pillars]
