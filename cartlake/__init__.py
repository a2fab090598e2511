"""PySpark jobs for the data lake of an online marketplace.

Landed CSV files are converted, cleaned, joined, catalogued and aggregated into sales, seller and
delivery metrics. A *job* is a function ``(spark, data_dir)`` that returns a DataFrame; jobs that
write output also take a ``lake_root`` path.
"""

__version__ = "0.1.0"
