"""Continuous ingestion of landed enrolment and ledger files with
Structured Streaming."""
