"""Models fitted to listing data: prices, fuel types, segments, spellings, column mappings and anomalies."""
