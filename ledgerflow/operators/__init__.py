"""DataFrame-to-DataFrame operators: normalisation, validation, reports, sequences."""
