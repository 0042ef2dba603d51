"""Coverage, claims and cost sharing. Monetary amounts are always decimals and are never rounded."""
