"""Job plans per business domain: cafe chain, workforce, food delivery."""
