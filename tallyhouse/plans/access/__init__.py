"""Row-level security for the sales fact table."""
