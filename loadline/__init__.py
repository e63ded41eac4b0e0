"""loadline: preparing daily cloud-usage series for forecasting, on Spark.

The library turns dirty, keyed daily usage tables (demand, capacity, cost and
availability per region and service) into audited, model-ready data: lenient
ingestion, deduplication, median and rule-based imputation, range repair and
IQR clipping; reports on missing values, date gaps and distributions; and
calendar, lag and rolling features with a chronological train/test split.
Every step is a Spark DataFrame transformation.
"""

__version__ = "0.1.0"
