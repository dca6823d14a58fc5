"""orderlens: retail order analytics on Spark.

The package turns landed order, customer and product tables into sales
reports, a cleaned order base, return-rate and trend analyses, per-group
findings and checked narratives. Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans, prunes and
pushes down the whole job and the work scales with the cluster.

Layout:

- ``sources``: table loading, CSV landing files, the typed store, JSON and
  narrative stores.
- ``functions``: column expressions shared by the operators (money, rates,
  normalisation, formatting).
- ``operators``: cleaning, reports, quality audits, rates, outliers, trends,
  correlation and the return-risk model.
- ``plans``: multi-step jobs (findings, narratives) composed from operators.
- ``streaming``: Structured Streaming jobs over landed order files.
"""

__version__ = "0.1.0"
