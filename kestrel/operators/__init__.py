"""DataFrame-to-DataFrame operators for the catalogue and order domains."""
