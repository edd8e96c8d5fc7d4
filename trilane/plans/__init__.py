"""Load jobs, page queries and analyses, organised by traffic type.

Each module defines DataFrame transformations, followed by the named queries. A query takes a
SparkSession and a data directory. Queries that write data also take ``store_dir``; if it is
omitted, they use a new store in scratch space.
"""
