"""End-to-end jobs: session analytics, the crawl catalog and text hash classes."""
