"""Spark analytics for four small businesses' raw tables.

The package turns the raw tables of a restaurant loyalty scheme, a pizza
delivery service, a video subscription service and a digital bank into
answers: spend and favourites, cleaned and typed deliveries, plan histories
and payments, node stays and account balances.  Every job is a lazy Spark
DataFrame built from built-in expressions, so the same code runs on a laptop
fixture and on a cluster.

Layout:

* ``sources``   - declared schemas, typed loads, table publishing and upserts
* ``functions`` - reusable Column expressions (missing values, units, weeks)
* ``operators`` - reusable DataFrame operators (best rows with ties,
  expansion of counted rows, bounded broadcasts)
* ``plans``     - the analyses of each business, each with a job that takes
  ``(spark, base_dir)`` and returns a DataFrame
* ``streaming`` - Structured Streaming versions of the running aggregates
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
