"""Trip analytics, implemented as DataFrame transformations.

Most take the output of ``enrichment.enrich_trips``. Strings are compared exactly, null keys form
their own groups, and input rows are not deduplicated.
"""
