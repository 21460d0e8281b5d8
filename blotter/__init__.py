"""blotter: incident analytics on Spark.

Loads, cleans and enriches police incident feeds; filters them the way the
crime dashboard does; computes trends, rankings, severity breakdowns and
profiles; extracts structured rows from report documents; trains and applies
a TF-IDF text classifier; and builds the tables behind map layers.

Every operator is a plain function over DataFrames (most return a DataFrame
or a Column), so they compose with ``DataFrame.transform`` and run unchanged
on a laptop or a cluster. ``blotter.plans`` holds ready-made jobs that read
a folder of tables and return one result each.
"""

__version__ = "0.1.0"
