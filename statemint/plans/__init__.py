"""End-to-end jobs over a folder of tables.

Every function here takes ``(spark, folder)`` and returns the job's
DataFrame; write jobs also take or resolve the store they write to.
"""
