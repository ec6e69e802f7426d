"""Reports and jobs assembled from the operators."""
