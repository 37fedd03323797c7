"""The named jobs. Each takes ``(spark, folder)``, reads the tables it needs from
``folder`` with declared schemas, and returns the result as a DataFrame."""
