"""touchline: football player and squad analytics on Apache Spark.

The package reads player exports (typed tables or raw CSV export lines), cleans
their money and date text, answers squad questions (left-footed midfielders,
strongest formation, value against wages, best-paid position, leading skills),
merges a change feed of player updates, and writes reports, relational tables
and wide-column tables. Every operator is a lazy DataFrame transformation;
only the sinks trigger Spark actions.
"""

__version__ = "0.1.0"

__all__ = ["__version__"]
