"""Jobs over a folder of shop tables.

Each job takes a SparkSession and the folder holding the tables (one
Parquet file per table, named after the table), reads what it needs with
the declared schemas and runs one operator with the shop's standard
parameters. Callers with other parameters call the operators directly.
"""
