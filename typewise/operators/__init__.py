"""DataFrame-to-DataFrame operators of the typing reports and the import."""
