"""Jobs over a data folder: publish the clean table once, run analyses, ingest uploads, write reports."""
