"""Small models fitted on a full dataset: k-means, PCA, PQ codebooks, linear probes and LSA."""
