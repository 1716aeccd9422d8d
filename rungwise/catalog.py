"""Registry of all analysis, job and streaming queries over the archive, keyed by name."""

from rungwise.jobs import queries as jobs
from rungwise.plans.catalog import ANALYSES, discover_queries
from rungwise.streaming import queries as streaming

QUERIES = ANALYSES | discover_queries(jobs, streaming)
