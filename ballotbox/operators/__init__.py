"""DataFrame-to-DataFrame operators; they know nothing about storage."""
