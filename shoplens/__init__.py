"""shoplens: commerce analytics as Spark DataFrame jobs.

Operators take DataFrames and keyword arguments and return lazy DataFrames;
Spark SQL plans and executes everything. Modules:

- ``sources``: typed table scans, CSV load and export, table writes and layout.
- ``functions``: shared column expressions (exact rounding, dates, labels).
- ``operators``: the reports, bulk changes, ledger and inventory jobs.
- ``plans``: jobs that read a folder of shop tables and run one operator.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
