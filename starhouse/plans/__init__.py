"""Layer builds, reports, audits and load jobs of the warehouse."""
