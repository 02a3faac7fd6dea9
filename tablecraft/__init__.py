"""tablecraft: lazy PySpark jobs for flights, weather, books, movies, web logs and taxi trips.

Every transformation takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst prunes columns, pushes filters and picks join
strategies. Readers and writers live in ``sources``, column helpers in
``functions``, reusable operators in ``operators``, the domain questions in
``plans``, stream jobs in ``streaming`` and command-line jobs in ``jobs``.
"""

__version__ = "0.1.0"

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
