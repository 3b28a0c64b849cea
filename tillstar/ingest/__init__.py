"""Raw-layer ingestion: export source documents to a landing folder, then load them with explicit schemas."""
