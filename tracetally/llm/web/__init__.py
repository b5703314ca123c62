"""URL filtering and archiving for crawled pages."""
