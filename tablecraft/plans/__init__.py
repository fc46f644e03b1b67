"""Analysis pipelines, one package per domain.

In each package, ``job`` contains the entry points that read from and write to given locations,
``queries`` runs individual analyses on a data directory, and ``sql`` provides DuckDB reference
queries for the tests. The other modules contain DataFrame transformations.
"""
