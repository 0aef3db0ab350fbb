"""Catalogue jobs.  Each job is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the stored tables (``catalog_titles``,
``catalog_lines``, ``catalog_json_docs``, ``timing_samples``,
``topic_terms``).  Where a job's result can be stated in SQL, the module keeps
that statement beside the job as a ``*_SQL`` constant; the tests run it in
DuckDB over the same tables and compare.
"""
