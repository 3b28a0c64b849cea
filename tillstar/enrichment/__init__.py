"""Enrichment: product name extraction from crawled pages and visitor IP geolocation."""
