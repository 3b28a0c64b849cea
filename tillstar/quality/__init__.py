"""Data quality: declarative tests for the star schema, plus profiles and audits of the raw layer."""
