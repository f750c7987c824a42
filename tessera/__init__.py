"""tessera: Spark-native analytics for entity x period panels.

A panel is a set of entities (countries, districts, customers) measured over
periods (years, months).  The library ingests messy indicator sources into a
long observation table, widens it into a dense panel, fills gaps, builds lag
and growth features, computes a weighted composite index, fits and explains
models with time-aware validation, forecasts each entity's trend with
bootstrap bands and answers ranking, comparison, cost and data-quality
questions.  Every operator is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and the work runs on executors.
"""

__version__ = "0.1.0"
