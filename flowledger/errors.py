"""Exceptions that abort a job."""


class JobError(Exception):
    """Base class for job failures. The message explains the cause to the user running the job."""


class ContractError(JobError):
    """A source lacks the columns or structure required to load it."""


class DataQualityError(JobError):
    """Strict mode found invalid rows that a lenient run would have quarantined."""


class ReconciliationError(JobError):
    """Row counts or monetary totals do not reconcile between two tables."""


class UnpublishedTableError(JobError):
    """A required table has not been published yet."""


class WriteConflictError(JobError):
    """A concurrent job published a change to a table that this job was using."""


class UsageError(JobError, ValueError):
    """The requested operation is not valid for the job's settings or warehouse."""


class InjectedFailure(JobError):
    """A failure raised deliberately to test job recovery."""
