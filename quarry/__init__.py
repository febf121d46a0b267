"""quarry: Spark jobs that link dictionary terms to publication titles and report on sales.

Two workloads share the package:

* term mentions: read a dictionary (``drugs``), clinical trials, articles and
  landed article files; split titles into words; link dictionary names to the
  words exactly or by a similarity ratio; write the links as JSON Lines.
* sales: read raw sales lines and a product dimension; compute revenue per sale
  time, the best sale times plus an ``Other`` row, a client by product-type
  pivot; profile, validate and augment the fact table.

Every operator is a ``DataFrame -> DataFrame`` function, so the work runs on
Spark and scales with the cluster. ``quarry.plans`` binds the operators to the
tables of a folder, ``quarry.streaming`` runs the same logic incrementally.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
