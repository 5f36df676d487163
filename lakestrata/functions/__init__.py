"""Column expressions: redaction, yes/no flags, fingerprints and time parsing."""
