"""Builders for Spark SQL expression strings, and helpers that apply them to DataFrames.

The tables in this project are wide, and building a ``Column`` takes several Py4J calls per operator. A SQL string is
sent to the JVM in a single call and produces the same query plan.
"""
