"""Readers: stored tables, landing folders of uploaded files, and the executor-side CSV/XLSX decoders."""
