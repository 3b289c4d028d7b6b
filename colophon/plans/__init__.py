"""End-to-end pipelines over a dataset directory.

Every public function in these modules takes ``(spark, data_dir)``, runs one job or report and returns
its result. Output is written to a new workspace in shared storage. The ``*_sql`` modules are
independent reference implementations in DuckDB SQL, and the tests compare the two sets of results.
"""
