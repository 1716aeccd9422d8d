"""Registry of analyses by name, runnable against an archive or a stored warehouse."""

import inspect
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rungwise.plans.gold import queries as gold
from rungwise.plans.insights import queries as insights
from rungwise.plans.models import queries as models
from rungwise.plans.opponents import queries as opponents
from rungwise.plans.quality import queries as quality
from rungwise.plans.serving import queries as serving
from rungwise.plans.silver import queries as silver
from rungwise.sources.layers import Query, StoredLayers


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


ANALYSES = discover_queries(silver, gold, serving, opponents, quality, insights, models)


def query_warehouse(
    spark: SparkSession, warehouse_root: str, name: str, **options
) -> DataFrame:
    """Run the named analysis using only stored silver and gold tables, without rebuilding or modifying them.

    Raises ValueError if the name is unknown or the analysis needs raw documents or fetched tables, and
    FileNotFoundError if a required table has not been stored.
    """
    if name not in ANALYSES:
        raise ValueError(f"There is no analysis named {name!r}")
    return ANALYSES[name](spark, StoredLayers(warehouse_root), **options)
