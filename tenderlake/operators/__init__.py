"""DataFrame-to-DataFrame operators of the harvest."""
