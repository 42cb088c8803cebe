"""Non-retryable errors, which a scheduler can distinguish from infrastructure failures."""


class LarkhouseError(Exception):
    """Base class for the library's own errors."""


class ConfigurationError(LarkhouseError):
    """A session setting, or a path or option passed to a job, is invalid."""


class SchemaMismatchError(LarkhouseError):
    """Column names or types do not match the table's declared schema."""


class EmptySourceError(LarkhouseError):
    """An empty input would have overwritten valid data."""


class DataTestError(LarkhouseError):
    """A data test failed in a job configured to stop on failure."""


class VerificationFailure(LarkhouseError):
    """A copy, repair or rerun did not produce the expected rows."""
