"""Sinks that write tables as CSV files, workbooks and boolean flag files for users and the portal.

Each writer creates a new directory. To overwrite an output, write to a version of a
:class:`billwright.storage.versions.VersionedFolder`, as the jobs do.
"""
