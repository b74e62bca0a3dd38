"""mentionkit: Spark-native batch jobs for two workloads.

* Mention graph: load a drug dictionary and two document feeds (publications and
  clinical trials), find which documents and journals mention each drug, and
  export the result as edge tables and a nested graph.
* Sales reports: turn raw sales lines and a product catalogue into daily revenue
  series and per-client category counts, export them, and reconcile them against
  a recomputation from the source lines.

Every transformation is a DataFrame-to-DataFrame function built from Spark's
own operators, so Catalyst plans it and the work runs distributed.
"""

__version__ = "0.1.0"
