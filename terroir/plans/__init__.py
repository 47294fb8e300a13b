"""The jobs, one package per subject.

Each package has DataFrame transforms in its topic modules, `queries`, whose functions take a session and
a data folder, and `sql`, which restates the queries in DuckDB SQL for the tests to compare with.
"""
