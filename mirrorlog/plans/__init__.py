"""Jobs over a data folder, one per published table or report."""
