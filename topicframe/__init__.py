"""topicframe: topic modelling and related-term search over text collections on Spark.

The package is a set of plain functions. Row-level work is written as
``Column -> Column`` expressions (``topicframe.functions``); everything else
takes and returns DataFrames (``topicframe.operators``, ``topicframe.sources``,
``topicframe.sinks``). ``topicframe.plans`` composes them into whole jobs and
``topicframe.streaming`` runs the incremental variants. The caller owns the
SparkSession and passes every path explicitly.
"""

__version__ = "0.1.0"
