"""End-to-end jobs over a folder of tables.

Every job here takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that store results (snapshots,
reports, cleaned tables) write under the session's output folder, see
:func:`monthwise.session.output_root`. Module-level ``*_SQL`` constants state
what a job returns as SQL over the same tables; the tests run them in DuckDB
and compare.
"""
