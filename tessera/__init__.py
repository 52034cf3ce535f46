"""tessera: semantic-model analytics on Spark.

Declared models, relationships, calculated fields and metrics become ordinary
DataFrames; catalog, retrieval, generation, evaluation and log jobs run as
Spark plans over whole tables.
"""

__all__ = ["session"]
