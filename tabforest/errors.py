"""Exceptions that tabforest raises for invalid input."""


class SchemaError(ValueError):
    """A table, file or batch does not have the declared columns or types."""


class NoTrainingRowsError(ValueError):
    """No valid rows remain to train a model on."""

    def __init__(self, message: str = "there is no usable row to train on") -> None:
        super().__init__(message)


class ModelError(ValueError):
    """A saved model is missing, has an unknown type, or is the wrong type for the job."""
