"""A traceable warehouse and metric layer for grocery distribution, built on PySpark."""
