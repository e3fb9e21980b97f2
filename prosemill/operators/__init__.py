"""DataFrame-to-DataFrame operators used to compose jobs."""
