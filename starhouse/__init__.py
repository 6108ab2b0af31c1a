"""starhouse: a CRM and ERP sales warehouse built on Spark.

Raw extracts are loaded into typed bronze tables, cleaned into silver tables
and published as a gold star schema (customer and product dimensions and a
sales fact), with reports, audits, landing-file ingest and streaming jobs on
top. Every job is a Spark DataFrame plan; nothing runs row by row in Python.
"""

__version__ = "0.1.0"
