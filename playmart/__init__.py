"""A data mart for a music app's song catalogue and listening log, built on PySpark."""
