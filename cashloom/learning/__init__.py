"""Models trained on ledger data. Their results do not depend on row order or partitioning."""
