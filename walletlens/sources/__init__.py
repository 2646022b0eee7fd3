"""See the package docstring of walletlens."""
