"""End-to-end jobs: each reads the landed tables under a root folder and returns a DataFrame.

Every job has the signature ``job(spark, root, **params)``.  Jobs that own a
table write it under the warehouse folder (see :mod:`railspark.workspace`)
and return it read back from storage.
"""
