"""Query name -> library function, for the tests."""

from reelstats.plans import (
    approximate,
    rating_studies,
    rating_trends,
    report_jobs,
    store_builds,
    store_maintenance,
    store_queries,
    streaming_queries,
)

QUERIES = {}
for module in (
    approximate,
    rating_studies,
    rating_trends,
    report_jobs,
    store_builds,
    store_maintenance,
    store_queries,
    streaming_queries,
):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            QUERIES.setdefault(name, fn)
