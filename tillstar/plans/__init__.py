"""Multi-stage jobs: the warehouse build, product enrichment and the documents-to-revenue pipeline."""
