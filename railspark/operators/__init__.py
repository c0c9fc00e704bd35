"""DataFrame-to-DataFrame operators over feed rows, stations and derived tables."""
