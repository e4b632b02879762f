"""Jobs and reports.  Each public ``*(spark, data_dir)`` function reads the
named input tables from ``data_dir`` and returns its result as a DataFrame."""
