"""Writers for published documents and images."""

from pelagos.sinks.files import publish_files, read_current, register_file_sink

__all__ = ["publish_files", "read_current", "register_file_sink"]
