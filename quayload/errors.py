"""Exceptions raised explicitly by loads. Any other exception comes from Spark or a source."""


class LoadError(Exception):
    """Base class for all exceptions raised by this library."""


class InvalidJob(LoadError, ValueError):
    """A job argument, or a file it references, is missing, malformed or unsupported."""


class BadColumnNames(LoadError, ValueError):
    """Flattening, mapping or cleaning would produce an empty or duplicate column name."""


class SchemaMismatch(LoadError):
    """Incoming rows are incompatible with the target table's schema."""


class TableExists(LoadError):
    """The target table already exists and the save mode is ``error``."""


class UnsafeWrite(LoadError):
    """A write would cause data loss, or its output would not be visible to readers."""


class RequestFailed(LoadError):
    """A strict API load got a non-200 response, or an overwrite load got only non-200 responses."""


class UnfinishedLoad(LoadError):
    """A table contains a partial load. The next write, or `Table.recover`, completes it."""


class ReusedName(LoadError):
    """A file already read by a stream was replaced, and the stream would skip the new version."""
