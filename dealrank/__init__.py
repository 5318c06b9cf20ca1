"""dealrank: rank companies by their chance of being a deal target next year.

The package is a set of PySpark DataFrame operators in four families:

* entity resolution (``operators.matching``): registry lookups and a blocked
  fuzzy name join between deal targets and company names;
* panel feature engineering (``operators.panel``): wide yearly accounts to a
  company-year panel with growth, margin, signed-log and lagged-event features;
* rare-event model training (``operators.models``): class-weighted MLlib tree
  models and a seeded random search;
* ranking evaluation (``operators.evaluation``): exact ROC/PR curves, capacity
  metrics and top-K lead lists.

``plans`` wires the operators into jobs over named tables, ``sources`` reads
tables and workbook files, and ``streaming`` holds the incremental jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
