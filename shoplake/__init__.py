"""shoplake: an online shop's analytics, data-quality and loading jobs on Spark.

The shop keeps six relational tables (customers, products, orders, order
items, reviews, shipments) plus an inbox of incoming order batches.  The
package reads them as Spark DataFrames and provides:

* ``operators``: revenue, customer, product, shipping and sketch reports, and
  the declared constraints as set-based checks;
* ``sources``: reading, counting, laying out and copying the tables;
* ``plans``: multi-step jobs (generating synthetic tables, ingesting orders,
  deduplicating, validating, shipping, refreshing reports);
* ``streaming``: the same work kept up to date as rows arrive;
* ``jobs``: one entry point per job, taking a session and a shop folder.
"""

__version__ = "0.1.0"
