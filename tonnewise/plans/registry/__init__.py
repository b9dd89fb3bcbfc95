"""The registry of municipalities and regions, and audits of how well the sources match it."""
