"""orderlens: marketplace order analytics and late-delivery risk on Spark.

The package turns a nine-table marketplace export (orders, customers, lines,
payments, reviews, products, sellers, postcode points and category names) into

* an order-level modelling table with a ``late`` label and only
  purchase-time features (:mod:`orderlens.plans.features`),
* marketplace analytics (:mod:`orderlens.plans.analytics`),
* feature profiling against a binary target (:mod:`orderlens.plans.profiling`),
* chronological splits and classifier metrics (:mod:`orderlens.plans.splits`,
  :mod:`orderlens.plans.metrics`),
* late-delivery risk models, calibration, persistence and scoring
  (:mod:`orderlens.models`), and
* streaming maintenance of the modelling table and its reports
  (:mod:`orderlens.streaming`).

Every job is a function from DataFrames to a DataFrame; ``orderlens.jobs``
wraps each one as ``job(spark, folder)`` over a folder of tables.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
