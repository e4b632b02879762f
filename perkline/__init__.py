"""perkline: employee-benefit analytics on Spark.

The library reads an HR roster and a sports-activity log, decides who earns
the active-commute bonus and the wellness days, prices both benefits, and
produces payroll tables, cost tables, data-quality reports and monitoring
reports.  Every transformation is a function from DataFrames to a DataFrame
built from native Spark expressions, so Catalyst plans it and the work is
distributed over the cluster.

Sub-packages:

* ``functions``  -- column expressions (keys, labels, money, dates, headers)
* ``operators``  -- reusable relational building blocks (dedup, windows, CDC)
* ``sources``    -- table readers, export-file parsers, CSV readers and writers
* ``plans``      -- whole jobs and reports, each a ``(spark, data_dir)`` entry
* ``streaming``  -- Structured Streaming jobs over the activity log and HR feed
"""

import logging

from perkline.policy import DEFAULT_POLICY, Policy

logging.getLogger("perkline").addHandler(logging.NullHandler())

__all__ = ["Policy", "DEFAULT_POLICY"]
