"""ML models: matrix factorisation, taste clustering, conversion and a two-tower network."""
