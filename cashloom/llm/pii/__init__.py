"""Detect and mask personal data (PII) using only built-in Spark functions.

Emails, IP addresses, card numbers and international phone numbers are matched by exact ``rules``.
Names, addresses, identifiers and secrets have no reliable rules or labels, so they use weak
supervision: ``labelers`` vote on loosely matched candidates, and a ``label_model`` learns how to
weight the votes.
"""

from cashloom.llm.pii.detection import (
    find_personal_data,
    mask_personal_data,
    train_span_models,
)

__all__ = ["find_personal_data", "mask_personal_data", "train_span_models"]
