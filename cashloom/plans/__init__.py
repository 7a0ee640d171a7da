"""Ready-to-run entry points. Each takes a session and a source folder and returns a DataFrame.

The source folder contains either one ``<table name>.parquet`` per table or a ledger written by this
library. ``Folders`` pairs a ledger with a separate input folder.

Plans that write take an ``output`` folder, which defaults to a new path in the shared workspace.
No plan modifies its source unless the source is also passed as the output.
"""
