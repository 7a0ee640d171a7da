"""Data I/O: typed scans, file streams, atomic commits and the shared working directory."""
