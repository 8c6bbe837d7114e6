"""Stage, archive, deliver and publish partitioned tables with PySpark.

Every step takes and returns DataFrames of paths, partitions or archives, so a single job can
process an entire data lake and file contents are only transferred on executors. See the README
for an overview of the packages.
"""

__version__ = "0.1.0"
