"""End-to-end jobs: compositions of operators, and the table-level entry points.

Functions named after a report take ``(spark, data_dir)``, read the tables
they need from ``data_dir`` and return a DataFrame.
"""
