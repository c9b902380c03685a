"""Remote patient monitoring analytics on Spark.

Access codes, device sessions and clinic command logs, plus wearable health
exports turned into daily per-patient summaries, trends, baselines and alerts.
Every job is a plain function over DataFrames; ``vitalspark.plans`` wires the
jobs to tables stored as ``<folder>/<table>.parquet``.

Output is informational and is not a diagnosis.
"""

__version__ = "0.1.0"
