"""End-to-end jobs and analyses, mostly functions that take ``(spark, source)``.

``source`` is a directory of input tables or a ``Tables`` instance. Sibling modules ending in
``_sql`` hold reference implementations in plain DuckDB SQL, which are not designed to scale; the
tests compare the results of the two.
"""
