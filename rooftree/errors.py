"""Custom exceptions raised by the jobs."""


class RooftreeError(Exception):
    """Base class for all exceptions in this library."""


class ConfigError(RooftreeError):
    """A config setting is missing, unknown or invalid."""


class OverlappingPathsError(RooftreeError):
    """Writing the output would overwrite or add files to one of the job's inputs."""


class MissingInputError(RooftreeError):
    """Nothing was found at an input's key or directory."""


class MissingColumnsError(RooftreeError):
    """An input is missing required columns."""


class RejectedRowsError(RooftreeError):
    """A strict run found rows that a lenient run would drop or quarantine."""


class NoPublishedVersionError(RooftreeError):
    """A versioned table was read before its first version was published."""


class MergeReconciliationError(RooftreeError):
    """The rows of a merged table do not reconcile with its inputs."""


class UnreadableObject(RooftreeError):
    """An object's content is not in a format that its reader supports."""
