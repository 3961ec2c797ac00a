"""Relational building blocks shared by the report plans. None of them
triggers a Spark action."""
