"""Detect licence statements in documents and classify their terms."""
