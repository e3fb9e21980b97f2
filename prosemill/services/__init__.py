"""Paid API wrappers that build requests for a user-supplied client and persist all responses."""
