"""Descriptive reporting jobs. They compute the data for charts and leave plotting to other tools."""
