"""Job registry, keyed by name. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from fleetwake import analytics, models, plans, quality, streaming

JOBS = {
    name: getattr(package, name)
    for package in (plans, quality, analytics, streaming, models)
    for name in package.__all__
}
