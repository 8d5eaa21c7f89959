"""DataFrame transformations for cleaning, quality gates, audits, matching and market reports."""
