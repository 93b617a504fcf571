"""statemint: bank-statement ingestion and ledger reconciliation on Spark.

The library turns decoded statement spreadsheets into canonical transactions,
finds the ones a ledger does not hold yet, stages or publishes them
idempotently and categorizes ledger rows with ordered keyword rules.  Every
job is a ``DataFrame -> DataFrame`` function, so the same code serves a
laptop and a large cluster.

Layout of the package:

* ``functions``  column expressions (name keys, money, dates, rules, CSV text)
* ``operators``  table-level jobs over DataFrames
* ``sources``    tables, workbook decoding, paged exports, CSV and the store
* ``plans``      end-to-end jobs that read a folder of tables
* ``streaming``  incremental versions of the conversion, import and reports
"""

__version__ = "0.1.0"
