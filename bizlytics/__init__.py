"""Spark-native analytics for five business case studies.

The package is layered:

* ``sources``   - declared table schemas, reading, and storing tables in a namespace.
* ``functions`` - column expressions: null markers, unit parsing, id lists, calendar fields,
  exact rounding.
* ``operators`` - reusable DataFrame operators (ranking with ties, as-of lookups, bills of
  materials, state journeys, ledgers, percentiles, shares).
* ``plans``     - the case studies (loyalty, delivery, subscriptions, bank, mart), each a
  class whose methods return lazy DataFrames, plus ``(spark, data_dir)`` entry functions.
* ``streaming`` - the live balance job on Structured Streaming.
"""

__version__ = "0.1.0"
