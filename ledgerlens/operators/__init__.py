"""DataFrame-to-DataFrame steps: normalization, stage, aggregates, responses, sketches, components, forecast."""
