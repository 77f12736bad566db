"""Reusable table operators built from DataFrame and Spark ML primitives."""
