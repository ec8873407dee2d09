"""User-facing exceptions raised by jobs."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)


class JobError(Exception):
    """Base class for errors that abort a job with a user-facing message."""


class SourceError(JobError):
    """An input is missing or lacks a required column."""


class ValidationError(JobError):
    """The data failed a required validation check."""


def summarize_error(error: Exception) -> str:
    """Return the first line of the error message, without the Java stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
