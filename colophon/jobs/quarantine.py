"""Strict mode: fail the run on invalid input instead of quarantining it."""

from pyspark.sql import DataFrame

from colophon.errors import RejectedInput


def raise_if_rejected(rejected: DataFrame, description: str) -> None:
    """Raise ``RejectedInput`` with the values of a sample row if any rows were rejected."""
    sample_row = rejected.first()
    if sample_row is not None:
        details = ", ".join(
            f"{name}={value}"
            for name, value in sample_row.asDict().items()
            if value is not None
        )
        raise RejectedInput(f"Strict mode refuses {description}, such as: {details}")
