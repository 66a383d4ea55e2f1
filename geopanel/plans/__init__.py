"""Jobs composed from the operators and functions: complaints, permits, the
street network and geocoding, blocks, the panel, its analyses and models."""
