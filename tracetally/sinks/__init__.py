"""Output tables for jobs. All writes are safe to retry after a crash."""
