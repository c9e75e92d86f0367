"""Data quality exceptions."""


class DataQualityError(ValueError):
    """The input failed a data quality check that the run enforces."""


class DuplicateKeyError(DataQualityError):
    """A key that must be unique has duplicates."""


class UnreadableValueError(DataQualityError):
    """A date or amount required by the report cannot be parsed."""


class RejectedRecordError(DataQualityError):
    """An extract contains malformed records that cannot be parsed against its header."""


class MissingColumnError(DataQualityError):
    """An extract or table is missing a column required by the report."""


class UnpublishedMonthError(DataQualityError):
    """The requested month was never published, or its publication is incomplete."""
